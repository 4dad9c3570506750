"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it leaves,
with the columns of ``documents``; the last returns packed pieces. ``run``
writes every stage's result under the shared checkpoint folder and goes on from
the written table, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.decontamination import find_leaks
from tickmetrics.llm.jaccard_join import near_duplicates
from tickmetrics.llm.packing import pack_documents
from tickmetrics.llm.personal_data import redact
from tickmetrics.llm.quality_rules import good_documents
from tickmetrics.llm.tables import saved
from tickmetrics.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of its own for each row, since ids may be null or repeated.

    Rows of a stored table are known by their file and ``_place`` in it, so its
    texts aren't written again. Other rows are stored first.
    """
    try:
        place = F.col("_metadata.row_index")
        return docs.withColumns({"_row": F.xxhash64("_metadata.file_path", place), "_place": place})
    except AnalysisException:
        return numbered(saved(docs, "numbered"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their language and source."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-equal texts; one row of those that share it."""
    docs = numbered(docs)
    groups = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"), k=5, percent=80)
    groups = saved(groups.select(F.col("doc_id").alias("_row"), "component_id"), "row-groups")
    ranked = groups.join(docs.select("_row", "_place", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_place", "_row"))["_row"]
    firsts = ranked.groupBy("component_id").agg(first.alias("_row"))
    # The dropped rows are the fewer ones; their numbers go to every task, so texts stay in place.
    dropped = groups.select("_row").join(firsts, "_row", "left_anti")
    return docs.join(F.broadcast(dropped), "_row", "left_anti").drop("_row", "_place")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    docs = numbered(docs)
    leaks = find_leaks(docs.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = saved(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return docs.join(F.broadcast(leaks), "_row", "left_anti").drop("_row", "_place")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048, with every piece of a document and its place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
