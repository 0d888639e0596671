"""Prepare a text corpus for training: five stages from raw documents to shards.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the next
stage reads it.  ``run`` applies them all to the table ``documents``.

Every stage keeps all columns of its input with their values, whatever their names; only the last one adds two, and
replaces columns of these names.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import decontamination, language, mixing, near_duplicates, shards
from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and the whole row in ``row``, so that an operator's new columns replace none of it."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and long ones that fit no language better than another.

    Null and empty texts have no letters.  Rows are judged alone, so repeated rows stay or go together.
    """
    found = language.identify_language(packed(docs, "text"), language.learn_dictionaries(docs))
    return found.where("accepted").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the smallest id.

    Repeated rows count as copies.  Documents with a null text stay; of those with equal ids, one.
    """
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain text of the table ``benchmark``; null and empty texts contain none."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks: never, once or up to three times.

    A null source is one of its own, and repeated rows are taken equally often.  The mix also deals its copies to shards
    of like composition; they are not kept, because the next stage makes shards of equal bytes, with equal texts together.
    """
    rows = packed(docs, "source", "doc_id").withColumn("words", mixing.word_count("row.text"))
    return mixing.draw_mix(mixing.plan_mix(rows, "source", F.col("words"), F.col("doc_id")), F.col("doc_id")).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: eight shards of equal bytes, and the document's place in its shard.

    Equal texts share a shard if they fit into one; null is a text like any other and takes one byte.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return shards.shard_groups(docs, F.col("text"), size.cast("long"), F.col("doc_id"), 8)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``; returns the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
