"""Rule-driven data-quality checks.

Rules are rows, not code: each rule names a column, a rule type and bound
text. Rows are joined to the rules in force for their feed and period, each
(row, rule) pair yields a violation flag, and violations are aggregated per
feed, period and rule. Rules naming an unknown column are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Text that marks an open bound in rule content ('low,high').
OPEN_BOUNDS = ("-fn", "+fn", "")


def _bound(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.isin(*OPEN_BOUNDS), F.lit(None)).otherwise(t.try_cast("decimal(38,10)"))


def rule_bounds(content: Column) -> tuple[Column, Column]:
    """Low and high bounds of ``low,high`` content; open or unreadable sides are null."""
    parts = F.split(content, ",", -1)
    return _bound(F.try_element_at(parts, F.lit(1))), _bound(F.try_element_at(parts, F.lit(2)))


def violates(rule_type: Column, content: Column, value: Column) -> Column:
    """Whether ``value`` (the column's text) breaks a not-null, range, length or zero rule."""
    low, high = rule_bounds(content)
    num = F.when(value.rlike(NUMBER_SHAPE), value.try_cast("decimal(38,10)"))

    def out_of(x: Column) -> Column:
        return (low.isNotNull() & (x < low)) | (high.isNotNull() & (x > high))

    length = F.length(value).cast("decimal(38,10)")
    return (F.when(rule_type == "not_null_rule", value.isNull() | (value == ""))
            .when(rule_type == "range_rule", value.isNull() | num.isNull() | F.coalesce(out_of(num), F.lit(False)))
            .when(rule_type == "length_rule", value.isNull() | F.coalesce(out_of(length), F.lit(False)))
            .when(rule_type == "zero_rule", F.coalesce(num == 0, F.lit(False)))
            .otherwise(F.lit(False)))


def column_text_map(df: DataFrame, columns: list[str]) -> Column:
    """A map from column name to the column's value as text, for rules that name columns by text."""
    entries = []
    for c in columns:
        entries += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*entries)
