"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes; the text is cut where the hash is the smallest for some bytes to either
side.  Cuts depend on nearby text only, so a passage has the same chunks wherever it stands, and an insertion
moves no cut but its own.  Chunks are compared by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bytes to either side among which a cut has the smallest hash; chunks are longer than this.
REACH = 24
LONGEST = 2048
NO_CUT = np.uint32(0xFFFFFFFF)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the 32 bytes up to each place: every byte's random number, shifted once per step since."""
    h = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        earlier = h[:-width] << np.uint32(width)
        h[width:] += earlier
    return h


def cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of UTF-8 bytes; characters stay whole."""
    n = len(data)
    h = gear_hashes(data)
    h[:-1][(data[1:] & 0xC0) == 0x80] = NO_CUT
    # smallest hash of REACH places before and after, by doubling windows
    padded = np.concatenate((np.full(REACH, NO_CUT), h, np.full(REACH, NO_CUT)))
    low, width = padded, 1
    while 2 * width <= REACH:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:len(low) - (REACH - width)], low[REACH - width:])  # low[i]: least of REACH from i
    ends = np.flatnonzero((h < low[:n]) & (h < low[REACH + 1:REACH + 1 + n])) + 1
    ends = np.unique(np.append(ends, n))
    long = np.flatnonzero(np.diff(ends, prepend=0) > LONGEST)
    if len(long):  # periodic text has no smallest hash: cut it at even steps
        more = np.concatenate([np.arange((ends[i - 1] if i else 0) + LONGEST, ends[i], LONGEST) for i in long])
        while (inside := (data[more] & 0xC0) == 0x80).any():
            more = more - inside
        ends = np.unique(np.append(ends, more))
    return ends


def document_key(id_col: str | Column, text_col: str | Column) -> Column:
    return F.xxhash64(id_col, text_col)


def chunk_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk: ``doc_key`` (hash of id and text), ``doc_id``, ``start`` and ``length`` in bytes, the text's ``size``, a 128-bit
    digest in ``d1`` and ``d2``, and whether the document has had the chunk before (``again``).  Null and empty texts have none."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                parts = []
                for key, doc, text in batch.iloc[i:i + 256].itertuples(index=False):
                    data = text.encode()
                    ends = cuts(np.frombuffer(data, np.uint8))
                    starts = np.concatenate(([0], ends[:-1]))
                    digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                    both = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                    again = np.ones(len(ends), bool)
                    again[np.unique(both[:, 0], return_index=True)[1]] = False
                    parts.append(pd.DataFrame({"doc_key": key, "doc_id": doc, "start": starts, "length": ends - starts, "size": len(data), "d1": both[:, 0], "d2": both[:, 1], "again": again}))
                if parts:
                    yield pd.concat(parts, ignore_index=True)

    texts = docs.select(document_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text <> ''")
    return texts.mapInPandas(split, "doc_key long, doc_id long, start int, length int, size int, d1 long, d2 long, again boolean")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """Passages that stand earlier too: ``doc_key``, ``doc_id``, ``start``, ``length`` (bytes), ``first_id`` and ``chunks``.

    A chunk's first place is in the document with the smallest id, and stays; every other place is a repeat.
    Repeats side by side form a run, and runs under ``min_bytes`` (stock phrases, licence lines) are left
    alone unless they are the whole text.  ``first_id`` is the smallest document that had a chunk of the run first.
    Repeated rows (equal id and text) are one document; different texts with one id are two, in the order of their
    ``doc_key``.  Documents without an id are passed over.
    """
    chunks = staged(chunk_table(docs, id_col, text_col), "chunks")
    place = F.struct("doc_id", "doc_key")
    repeated = staged(chunks.where("NOT again").groupBy("d1", "d2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first < last").drop("last"), "repeated_chunks")
    others = chunks.where("NOT again").join(repeated.hint("merge"), ["d1", "d2"]).where(place > F.col("first"))
    columns = ["doc_key", "doc_id", "start", "length", "size", "first_id"]
    repeats = others.withColumn("first_id", F.col("first.doc_id")).select(columns).unionByName(
        chunks.where("again").withColumn("first_id", F.col("doc_id")).select(columns)).dropDuplicates(["doc_key", "start"])
    # within a run, start minus the length of the repeats before it stays the same
    before = Window.partitionBy("doc_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    runs = repeats.withColumn("run", F.col("start") - F.coalesce(F.sum("length").over(before), F.lit(0)))
    return runs.groupBy("doc_key", "doc_id", "run").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.min("first_id").alias("first_id"), F.count("*").alias("chunks"), F.max("size").alias("size")
    ).where((F.col("length") >= min_bytes) | (F.col("length") == F.col("size"))).drop("run", "size")


@F.pandas_udf(T.StringType())
def cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without their (start, length) byte spans."""
    out = []
    for text, own in zip(texts, spans):
        if own is not None and len(own):
            data, at, kept = text.encode(), 0, []
            for span in sorted(own, key=lambda s: s["start"]):
                kept.append(data[at:span["start"]])
                at = span["start"] + span["length"]
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """The documents with their repeated passages cut out; other columns stay, and so do repeated rows."""
    spans = repeated_runs(docs, id_col, text_col, min_bytes).groupBy("doc_key").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    cut = docs.join(spans, document_key(docs[id_col], docs[text_col]) == spans["doc_key"], "left").withColumn("_text", cut_out(docs[text_col], "_spans"))
    return cut.select(*[F.col("_text").alias(c) if c == text_col else docs[c] for c in docs.columns])


def document_chunk_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of documents that an earlier document (or the same one before) has too."""
    return repeated_runs(read_table(spark, data_dir, "documents")).drop("doc_key")
