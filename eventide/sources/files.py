"""Text and CSV sources, including CSV dialects with custom record separators, headers and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def scan_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line (``value``) of a file or folder."""
    r = spark.read
    if line_sep is not None:
        r = r.option("lineSep", line_sep)
    return r.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", header: bool = False
             ) -> DataFrame:
    """A typed CSV table with a declared schema (no inference)."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def scan_csv_dialect(spark: SparkSession, path: str, fields: list[str], sep: str, line_sep: str,
                     header: bool = True, comment: str | None = None) -> DataFrame:
    """CSV with a custom field and record separator, header and comment records; all fields read as text.

    Records whose field count differs from ``fields`` keep their raw text in
    ``_corrupt_record`` (null for well-formed records). Quoting is off, so
    quote characters are ordinary text.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])
    r = (spark.read.schema(schema).option("sep", sep).option("lineSep", line_sep).option("header", header)
         .option("quote", "\u0000").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if comment:
        r = r.option("comment", comment)
    return r.csv(path)
