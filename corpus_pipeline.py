"""Corpus preparation from raw documents to token ids: quality, duplicates, leaks, secrets, tokens.

Each stage takes what the one before kept, as written to Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, duplicates, leaks, quality, secrets
from eventide.llm.texts import saved, table, without


#: Agreeing words from which a benchmark passage costs a document its place.
LEAK_WORDS = 8


def text_id() -> Column:
    """A number for a doc_id together with its text: different texts never share one."""
    return F.xxhash64("doc_id", "text")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value, next to its text: operators carry it along, whatever its columns are called."""
    return docs.select(F.struct("*").alias("row"), "text")


def by_text(docs: DataFrame) -> DataFrame:
    """The texts, each under its ``text_id``."""
    return docs.select(text_id().alias("doc_id"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the counting rules or the quality classifier reject."""
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    return quality.judge(whole_rows(docs), model, keys=("row",)).where("kept").select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8).

    Of rows that repeat both doc_id and text, one stays; different texts under one doc_id are judged each by itself.
    """
    groups = duplicates.near_duplicates(by_text(docs)).groupBy("doc_id").agg(F.first("component_id").alias("component"), F.count("*").alias("n"))
    names = docs.select(text_id().alias("doc_id"), F.col("doc_id").alias("name")).distinct()
    groups = saved(groups.join(names, "doc_id"), "groups")
    first = groups.groupBy("component").agg(F.min(F.struct("name", "doc_id")).alias("first")).select("first.doc_id", F.lit(True).alias("first"))
    judged = saved(groups.join(first, "doc_id", "left").select("doc_id", F.coalesce("first", F.lit(False)).alias("stays"), "n"), "judged")
    repeated = judged.where("stays and n > 1")
    once = without(docs, judged.where("not stays or n > 1"), text_id())
    if repeated.isEmpty():
        return once
    rows = docs.select(text_id().alias("id"), F.struct("*").alias("row")).join(repeated.select(F.col("doc_id").alias("id")), "id", "left_semi")
    return once.union(rows.groupBy("id").agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share at least LEAK_WORDS words with a benchmark passage; other texts under the same doc_id stay.

    Shorter items are found as well, but a word or a common phrase of theirs is no reason to lose a document.
    """
    found = leaks.find_leaks(by_text(docs), table(spark, sf_dir, "benchmark"))
    return without(docs, found.where(F.col("agreeing") >= LEAK_WORDS), text_id())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count their characters anew; every document stays."""
    found = secrets.find_secrets(whole_rows(docs), mask=True, keys=("row",))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return found.select(*(
        F.when(F.size("found") > 0, changed[f.name].cast(f.dataType)).otherwise(F.col("row")[f.name]).alias(f.name) if f.name in changed else F.col("row")[f.name].alias(f.name)
        for f in docs.schema
    ))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_documents(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_duplicates),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; each result is written to the shared checkpoint folder first."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
