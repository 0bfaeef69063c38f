"""Topic messages: decoding JSON or CSV payloads and encoding rows as messages.

The transport (Kafka) is Spark's own ``format("kafka")`` source and sink; these
functions work on its ``key`` / ``value`` columns, so they run the same on a
table of stored messages and on a live topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import strip_ws


def is_json_object(value: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text).

    The parsers ignore what follows a complete value, so the text is read as the
    only element of an array and as the only member of an object: text after the
    value breaks at least one of them. Repeated members are allowed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}")))) == 1
    return F.coalesce(value.rlike(r"^\s*\{") & alone & member, F.lit(False))


def decode_json_messages(df: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """Adds the schema's fields as columns and a ``valid`` flag; unknown members are ignored."""
    parsed = F.from_json(F.col(value_col), schema)
    names = [f.split()[0] for f in schema.split(",")]
    return df.select("*", *[parsed[n].alias(n) for n in names], is_json_object(F.col(value_col)).alias("valid"))


#: A field of a comma-separated record: quoted, with quotes inside doubled, or plain text that no quote begins.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def decode_csv_messages(df: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """Adds the schema's fields as columns and a ``valid`` flag, for messages that hold one comma-separated record.

    A record fits if it has exactly the fields of the schema and every typed one can be read. Commas and line breaks
    inside quotes are text. Text fields are kept as they stand; white space around numbers is ignored. In a message
    that does not fit, all fields are null.
    """
    fields = T.StructType.fromDDL(schema).fields
    value = F.col(value_col)
    record = "^" + ",".join([CSV_FIELD] * len(fields)) + r"\z"
    fits, columns = value.rlike(record), []
    for i, field in enumerate(fields, 1):
        raw = F.regexp_extract(value, record, i)
        text = F.when(raw.startswith('"'), F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
        if isinstance(field.dataType, T.StringType):
            columns.append(text)
            continue
        text = strip_ws(text)
        if isinstance(field.dataType, T.IntegralType):
            text = F.when(text.rlike(WHOLE_NUMBER), text)
        columns.append(text.try_cast(field.dataType))
        fits = fits & columns[-1].isNotNull()
    valid = F.coalesce(fits, F.lit(False))
    return df.select("*", *(F.when(valid, c).alias(f.name) for c, f in zip(columns, fields)), valid.alias("valid"))


def encode_json_messages(df: DataFrame, key: Column, columns: list[str] | None = None) -> DataFrame:
    """``key`` and ``value`` columns for a topic sink; nulls are omitted from the JSON object."""
    cols = columns or df.columns
    return df.select(key.cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))
