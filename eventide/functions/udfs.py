"""Python user functions, for logic that built-in expressions do not cover.

Each runs over Arrow batches (pandas UDFs); the built-in equivalents in the
jobs stay the fast path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.DoubleType())
def average_udaf(values: pd.Series) -> float:
    """Grouped-aggregate average from a sum and a count (nulls skipped; no rows gives null)."""
    v = values.dropna()
    return float(v.sum()) / len(v) if len(v) else None


@pandas_udf(T.StringType())
def upper_trim_udf(names: pd.Series) -> pd.Series:
    """Vectorised upper-case after trimming white space (Unicode rules)."""
    return names.str.strip(" \t\n\r\f\x0b").str.upper()


def register_udfs(spark: SparkSession) -> None:
    """Make the Python functions callable from SQL."""
    spark.udf.register("average_udaf", average_udaf)
    spark.udf.register("upper_trim", upper_trim_udf)
