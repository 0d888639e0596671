"""Bytes that belong to a string of 200 bytes found more than once in a corpus.

Every window of 200 bytes has an anchor, the 32 bytes with the smallest rolling hash in it.  Neighbouring
windows with one anchor form a segment; equal windows have equal anchors, so only segments of one anchor need
comparing.  Equal segments repeat as a whole.  The different segments of an anchor are joined into a text whose
Burrows-Wheeler transform yields the common prefixes of all suffixes by increasing length: breadth-first
backward extension sets the shorter ones, and what is left unset at 200 bytes is a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.llm.chunks import gear_hashes
from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

LENGTH = 200
GRAM = 32
#: A common string of LENGTH bytes holds the anchor and at least this many bytes on one of its sides.
SIDE = (LENGTH - GRAM) // 2
BREAK = 0xFF  # never occurs in UTF-8
BATCH_BYTES = 1 << 21
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SEGMENT = "row long, first int, last int, anchor int, key long, digest long"


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    return np.multiply.accumulate(out, out=out)


class RangeHash:
    """Hashes of byte ranges; equal bytes have equal hashes wherever they stand."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) < len(data):
            n = max(2 * len(self.up), len(data))
            self.up, self.down = powers(self.base, n), powers(pow(self.base, -1, 1 << 64), n)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * self.down[starts]
        return (h ^ (h >> np.uint64(31))).view(np.int64)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each segment, and the last byte of its anchor."""
    m = len(data) - LENGTH + 1
    if m < 1:
        return (np.zeros(0, np.int64),) * 3
    low = (gear_hashes(data).astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64))[GRAM - 1:]
    places, width = LENGTH - GRAM + 1, 1
    while 2 * width <= places:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    anchor = (np.minimum(low[:m], low[places - width:places - width + m]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return first, np.append(first[1:], m) - 1, anchor[first]


def repeated_windows(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place, whether the ``length`` bytes from it occur at another place too (256 at most).

    Places whose bytes reach past a BREAK have no meaning.  ``text`` ends with a BREAK.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key |= padded[j:j + n] << np.uint64(56 - 8 * j)
    suffixes, depth, groups = np.argsort(key), 8, None
    while True:
        ranked = key[suffixes]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        if groups is None:
            groups = np.flatnonzero(new)  # suffixes with the same first eight bytes
        if depth >= length:
            break
        rank = np.empty(n + depth, np.uint64)
        rank[suffixes], rank[n:] = np.cumsum(new), 0
        key, depth = rank[:n] << np.uint64(32) | rank[depth:depth + n], 2 * depth
        suffixes = np.argsort(key)
    place = np.empty(n, np.int64)
    place[suffixes] = np.arange(n)
    before = text[suffixes - 1]  # the transform
    back = place[suffixes - 1]  # where each suffix, longer by that byte, stands

    known = np.zeros(n + 1, bool)  # known[i]: suffixes i - 1 and i share fewer bytes than the current length
    known[groups], known[n] = True, True
    starts, ends = groups, np.append(groups[1:], n)
    for _ in range(8, length):
        sizes = ends - starts
        if not len(sizes):
            break
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(owner)) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        used = before[at] != BREAK
        owner, at = owner[used], at[used]
        if not len(at):
            break
        extended = owner << 8 | before[at]
        order = np.argsort(extended, kind="stable")
        extended = extended[order]
        heads = np.flatnonzero(np.concatenate(([True], extended[1:] != extended[:-1])))
        ends = np.maximum.reduceat(back[at[order]], heads) + 1
        starts = ends - np.diff(heads, append=len(extended))
        fresh = ~known[ends]
        starts, ends = starts[fresh], ends[fresh]
        known[ends] = True
    out = np.zeros(n, bool)
    out[suffixes] = ~(known[:-1] & known[1:])
    return out


def find_segments(texts: DataFrame) -> DataFrame:
    """All segments of the columns ``row`` and ``text``, with hashes of the anchor (``key``) and of the segment."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_anchor, of_segment = map(RangeHash, BASES)
        for batch in batches:
            for i in range(0, len(batch), 256):
                parts = []
                for row, text in zip(batch["row"].iloc[i:i + 256], batch["text"].iloc[i:i + 256]):
                    data = np.frombuffer(text.encode(), np.uint8)
                    first, last, anchor = segments(data)
                    if len(first):
                        parts.append((np.full(len(first), row), first, last, anchor, of_anchor.of(data, anchor + 1 - GRAM, anchor + 1),
                                      of_segment.of(data, first, last + LENGTH)))
                if parts:
                    yield pd.DataFrame(dict(zip(("row", "first", "last", "anchor", "key", "digest"), map(np.concatenate, zip(*parts)))))

    return texts.mapInPandas(find, SEGMENT)


def compare_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans covered by repeated windows among segments sorted by key; keys never straddle two comparisons."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "digest"])
        # without company on either side of the anchor, no window can have an equal
        rows = rows[rows.duplicated(["key", "before"], keep=False) | rows.duplicated(["key", "after"], keep=False)]
        if not len(rows):
            return pd.DataFrame({"row": [], "start": [], "end": []})
        sizes = rows["data"].str.len().to_numpy() + 1
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        found = repeated_windows(np.frombuffer(b"".join(x + b"\xff" for x in rows["data"]), np.uint8))
        owner = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(owner)) - starts[owner]
        found &= (at <= sizes[owner] - 1 - LENGTH) & rows["alone"].to_numpy()[owner]
        edges = np.flatnonzero(np.diff(found, prepend=False, append=False))
        begin, end, who = edges[::2], edges[1::2], owner[edges[::2]]
        first = rows["first"].to_numpy()[who] - starts[who]
        return pd.DataFrame({"row": rows["row"].to_numpy()[who], "start": begin + first, "end": end - 1 + LENGTH + first})

    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += int(batch["data"].str.len().sum())
        if held >= BATCH_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            whole = rows["key"] != rows["key"].iloc[-1]
            ready, rest = rows[whole], rows[~whole]
            part = ready["data"].str.len().cumsum() // BATCH_BYTES
            for _, some in ready.groupby(part.groupby(ready["key"]).transform("first")):
                yield compare(some)
            waiting, held = [rest], int(rest["data"].str.len().sum())
    if waiting:
        yield compare(pd.concat(waiting, ignore_index=True))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (``row``, ``start``, ``end``) covered by repeated strings of 200 bytes; spans may overlap."""
    found = staged(find_segments(texts), "segments")
    kinds = found.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min("row").alias("sample"))
    kinds = kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("key"))).where("n > 1 OR kinds > 1")
    found = staged(found.join(staged(kinds, "repeated_segments").hint("merge"), ["key", "digest"]), "candidates")
    equal = found.where("n > 1").select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    # one sample of each different segment of an anchor, cut from its text
    wanted = found.where("kinds > 1 AND row = sample").groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "anchor", "key", "digest", (F.col("n") == 1).alias("alone"))).alias("parts"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                out = []
                for row, text, parts in zip(*(batch[c].iloc[i:i + 256] for c in ("row", "text", "parts"))):
                    data = text.encode()
                    for p in parts:
                        a = p["anchor"] + 1
                        out.append((row, p["first"], p["key"], p["digest"], p["alone"], xxhash.xxh64_intdigest(data[max(0, a - GRAM - SIDE):a]) >> 1,
                                    xxhash.xxh64_intdigest(data[a - GRAM:a + SIDE]) >> 1, data[p["first"]:p["last"] + LENGTH]))
                yield pd.DataFrame(out, columns=["row", "first", "key", "digest", "alone", "before", "after", "data"])

    cut = texts.join(wanted.hint("merge"), "row").mapInPandas(
        extract, "row long, first int, key long, digest long, alone boolean, before long, after long, data binary")
    count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partly = cut.repartition(count, "key").sortWithinPartitions("key").mapInPandas(compare_segments, "row long, start int, end int")
    return equal.unionByName(partly)


@F.pandas_udf(T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.StringType()).add("kept_sha256", T.StringType()))
def remove_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Cut out byte spans; ``kept`` replaces characters that a cut has split."""
    out = []
    for text, own in zip(texts, spans):
        data, removed, runs, at, kept = text.encode(), 0, 0, 0, []
        for start, end in sorted((s["start"], s["end"]) for s in (own if own is not None else ())):
            if start > at or not runs:
                kept.append(data[at:start])
                runs, removed, at = runs + 1, removed + end - start, end
            elif end > at:
                removed, at = removed + end - at, end
        rest = b"".join([*kept, data[at:]])
        out.append((removed, runs, rest.decode(errors="replace"), hashlib.sha256(rest).hexdigest()))
    return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (text) and ``kept_sha256`` to every document.

    Every byte covered by a 200-byte string that also starts anywhere else, in the same document too, is
    removed.  A null text is empty.  Columns of these names are replaced.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    keyed = docs.drop(*names).withColumns({"_row": F.xxhash64(id_col, text_col), "_text": F.coalesce(text_col, F.lit(""))})
    spans = repeated_spans(keyed.select(F.col("_row").alias("row"), F.col("_text").alias("text")))
    spans = staged(spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("_spans")), "repeated_spans")
    done = keyed.join(spans.hint("merge"), "_row", "left").withColumn("_done", remove_spans("_text", "_spans"))
    return done.select(*[c for c in docs.columns if c not in names], F.octet_length("_text").cast("long").alias("n_bytes"), "_done.*")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that the corpus repeats."""
    docs = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
