"""Enrichment through a per-task resource."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.enrich import IpClassifier, map_with_resource
from eventide.sources.tables import actions


def action_remote_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action's client IP classified by a lookup resource opened once per task and closed afterwards."""
    a = actions(spark, base_dir, ["log_id", "game_id", "client_ip"])

    def lookup(resource, pdf):
        pdf = pdf.copy()
        pdf["ip_class"] = [resource.classify(v) for v in pdf["client_ip"].tolist()]
        return pdf

    return map_with_resource(a, IpClassifier, lookup, lambda r: r.close(),
                             "log_id long, game_id string, client_ip string, ip_class string")
