"""Jobs over the project's tables. Each job takes ``(spark, base_dir)`` and returns a DataFrame."""
