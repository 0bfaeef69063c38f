"""Text splitting and parsing expressions (all built-in Spark functions)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.columns import strip_ws


def split_keep_inner(c: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty items but keeping inner ones.

    ``'vip,,newbie,'`` gives ``['vip', '', 'newbie']`` and ``''`` gives ``[]``.
    """
    lit_sep = re.escape(sep)
    trimmed = F.regexp_replace(c, rf"({lit_sep})+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, lit_sep, -1))


def split_any(c: Column, separators: str) -> Column:
    """Split on any of the given characters and drop empty items; null stays null."""
    cls = "[" + "".join(re.escape(ch) for ch in separators) + "]"
    return F.array_remove(F.split(c, cls, -1), "")


def words(c: Column) -> Column:
    """Maximal runs of characters other than space, tab, carriage return and line feed."""
    return F.array_remove(F.split(c, "[ \\t\\r\\n]+", -1), "")


# One ``k=v`` item of ``&``-separated text: starts at the text start or after ``&``, key trimmed and non-empty
# and free of ``=``, value (trimmed) up to the next ``&``.
EXT_ITEM = r"(?:^|&)\s*([^=&\s](?:[^=&]*[^=&\s])?)\s*=\s*([^&]*?)\s*(?=&|$)"


def ext_map(c: Column) -> Column:
    """Parse ``k=v&k=v`` text into a map.

    Items split at their first ``=``; keys and values are trimmed of white space;
    items without ``=`` or with an empty key are dropped; the last of a repeated
    key wins. Null text gives a null map. Keys and values come from two native
    regular-expression extractions of the same items; only text with a repeated
    key takes the slower element-wise path.
    """
    keys = F.regexp_extract_all(c, F.lit(EXT_ITEM), 1)
    values = F.regexp_extract_all(c, F.lit(EXT_ITEM), 2)
    return (F.when(c.isNull(), F.lit(None))
            .when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_arrays(keys, values))
            .otherwise(ext_map_last_wins(c)))


def ext_map_last_wins(c: Column, item_sep: str = "&", kv_sep: str = "=") -> Column:
    """``ext_map`` by splitting and filtering arrays element by element (handles repeated keys)."""
    items = F.split(c, re.escape(item_sep), -1)
    pairs = F.transform(items, lambda i: F.struct(
        strip_ws(F.substring_index(i, kv_sep, 1)).alias("k"),
        strip_ws(F.substr(i, F.instr(i, kv_sep) + 1)).alias("v"),
        (F.instr(i, kv_sep) > 0).alias("ok")))
    valid = F.filter(pairs, lambda p: p["ok"] & (p["k"] != ""))
    # keep an entry only when no later entry has the same key, so the last one wins
    last = F.filter(valid, lambda p, i: ~F.exists(F.slice(valid, i + 2, F.size(valid)), lambda q: q["k"] == p["k"]))
    return F.when(c.isNotNull(), F.map_from_entries(F.transform(last, lambda p: F.struct(p["k"], p["v"]))))
