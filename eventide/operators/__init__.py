"""DataFrame -> DataFrame operators: scopes, running statistics, boards, joins, windows and quality checks."""
