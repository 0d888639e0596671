"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Because the same hashes survive in every text, fingerprints of texts of very different length compare
well, and those of two texts together make up the fingerprint of their union.  A short text may have no such hash; it
keeps its smallest one instead, which tells equal texts but no parts.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.llm.decontamination import word_hashes
from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

SHINGLE = 5
#: Hashes from 0 to 2^62 are kept: a quarter of all.
KEPT_BITS = 62
IDS_A_BLOCK = 2048


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted distinct kept hashes (32 bits each) of the text's five-word shingles as ``name``.

    A text under five words is one shingle.  A text none of whose hashes is small enough keeps its
    smallest, so only texts without words have an empty fingerprint.
    """
    df = df.withColumn("_words", word_hashes(F.col(text)))
    last = F.greatest(F.size("_words") - SHINGLE, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]))
    df = df.withColumn("_hashes", F.when(F.size("_words") > 0, hashes).otherwise(F.array().cast("array<bigint>")))
    small = F.filter("_hashes", lambda h: F.shiftrightunsigned(h, KEPT_BITS) == 0)
    df = df.withColumn("_small", small)
    least = F.slice(F.array_sort("_hashes"), 1, 1)
    kept = F.when(F.size("_small") > 0, F.col("_small")).otherwise(least)
    return df.withColumn(name, F.array_sort(F.array_distinct(F.transform(kept, lambda h: F.shiftrightunsigned(h, KEPT_BITS - 32))))).drop("_words", "_hashes", "_small")


def resemblance(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' union, 0 to 1; two empty ones are equal."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Part of the first fingerprint found in the second, 0 to 1; an empty one is contained.

    Null if the first text had no hash below the threshold, unless both keep the same one: longer texts drop such hashes.
    """
    stands_in = (F.size(a) == 1) & (F.get(a, F.lit(0)) >= 1 << 32)
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) == 0, 1.0).when(~stands_in | (shared > 0), shared / F.size(a))


def printed(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), "-")


def with_next(docs: DataFrame, key: str, columns: list[str], prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next higher ``key``; after the last row comes the first.

    ``prepare`` adds derived columns before the rows meet, once for every row.

    Rows meet in blocks of at most ``IDS_A_BLOCK`` different keys, each with a copy of the next block's
    first row, so no task sorts more than a block.  Rows of equal key follow each other by hash.
    """
    docs = docs.withColumns({"_block": F.floor(F.col(key) / IDS_A_BLOCK), "_copy": F.lit(False)})
    around = Window.orderBy("_block")
    # one narrow row a block
    firsts = staged(docs.groupBy("_block").agg(F.min(key).alias("_first")).select(
        "_first", F.coalesce(F.lag("_block").over(around), F.max("_block").over(Window.partitionBy())).alias("_before")), "block_starts")
    copies = docs.join(firsts, docs[key] == firsts["_first"]).withColumns({"_block": F.col("_before"), "_copy": F.lit(True)}).drop("_first", "_before")
    order = Window.partitionBy("_block").orderBy("_copy", key, F.xxhash64(columns[0]))
    both = prepare(docs.unionByName(copies))
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("NOT _copy").drop("_block", "_copy")


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose second half is replaced by the start of the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # documents without an id come first, spread over blocks of their own
    docs = docs.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 62)) + F.pmod(F.xxhash64("text"), F.lit(1 << 40))))
    pairs = with_next(docs, "key", ["text", "print"], lambda rows: add_fingerprint(rows, "text", "print"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    pairs = add_fingerprint(pairs, "edited", "edited_print")
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("print")).alias("fingerprint"), printed(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
        containment(F.col("print"), F.col("next_print")).alias("held_by_next"))
