"""Reshaping: tag-policy matching, union of differently shaped feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def policy_condition(tags: Column, clauses: Sequence[tuple[Sequence[str], Sequence[str]]]) -> Column:
    """True when any clause holds; a clause holds when all ``all_of`` tags are in the set and no ``none_of`` tag is."""
    tags = F.array_compact(tags)  # a null tag would turn "does not contain" into null
    cond = F.lit(False)
    for all_of, none_of in clauses:
        c = F.lit(True)
        for t in all_of:
            c = c & F.array_contains(tags, F.lit(t))
        for t in none_of:
            c = c & ~F.array_contains(tags, F.lit(t))
        cond = cond | c
    return cond


def tag_rule_match(df: DataFrame, tags: Column, policies: Sequence[tuple[str, Sequence[str], Sequence[str]]],
                   rule_col: str = "rule_id") -> DataFrame:
    """One row per input row and policy that holds on the row's tag set.

    Policies are ``(rule_id, all_of, none_of)`` clauses, OR-ed per rule id. They
    are compiled into column expressions, so matching is a projection and an
    ``explode``: no join, and no pairing of rows with rules.
    """
    by_rule: dict[str, list[tuple[Sequence[str], Sequence[str]]]] = {}
    for rule_id, all_of, none_of in policies:
        by_rule.setdefault(rule_id, []).append((all_of, none_of))
    hits = F.array_compact(F.array(*[F.when(policy_condition(tags, clauses), F.lit(rid))
                                     for rid, clauses in by_rule.items()]))
    return df.withColumn(rule_col, F.explode(hits))


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Bag union of feeds already mapped onto one shape (columns matched by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_predicate(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows matching a predicate given as a column or as SQL text (equality, comparison, ``LIKE``...)."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def parse_delimited(df: DataFrame, line_col: str, fields: Sequence[tuple[str, str]], sep: str) -> DataFrame:
    """Typed columns from delimited lines: split on the literal ``sep`` (empty fields kept), cast each field.

    Missing fields and values that do not cast become null instead of failing.
    """
    import re
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    cols = [F.try_element_at(parts, F.lit(i + 1)).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    return df.select("*", *cols)


def parse_envelope(df: DataFrame, line_col: str, header_sep: str = "|", body_sep: str = ",") -> DataFrame:
    """Flatten ``k=v&k=v<header_sep>a,b,c`` lines: the header as a map, the body as trimmed fields.

    The last separator ends the header, whose values may hold others. A line without one is all body.
    """
    import re
    from eventide.functions.text import ext_map
    from eventide.functions.columns import strip_ws
    line = F.col(line_col)
    body = F.substring_index(line, header_sep, -1)
    head = F.left(line, F.length(line) - F.length(body) - F.lit(len(header_sep)))
    return df.select("*", ext_map(head).alias("header"),
                     F.transform(F.split(body, re.escape(body_sep), -1), lambda x: strip_ws(x)).alias("fields"))


def redistribute(df: DataFrame, mode: str, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Spread rows without changing them: ``hash`` by keys, ``even`` round-robin, ``single`` into one partition."""
    if mode == "hash":
        return df.repartition(n, *keys)
    if mode == "even":
        return df.repartition(n)
    if mode == "single":
        return df.repartition(1)
    raise ValueError(f"unknown mode {mode!r}")
