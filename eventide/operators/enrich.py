"""Mapping rows through a resource that is opened once per task and closed afterwards.

This is the hook for remote enrichment (a lookup service, a model): the
resource is opened when a task starts, used for every Arrow batch of the
partition, and closed in a ``finally`` block even when the task fails.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None], schema: T.StructType | str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


class IpClassifier:
    """A small lookup resource: classifies address text as private, loopback, public or invalid."""

    def __init__(self):
        self.cache: dict[str, str] = {}

    def classify(self, text: str | None) -> str | None:
        if text is None:
            return None
        hit = self.cache.get(text)
        if hit is None:
            try:
                ip = ipaddress.ip_address(text.strip())
                hit = "loopback" if ip.is_loopback else "private" if ip.is_private else "public"
            except ValueError:
                hit = "invalid"
            self.cache[text] = hit
        return hit

    def close(self) -> None:
        self.cache.clear()
