"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into the other.  Every word makes its
shorter and its replaced forms and looks each up in Bloom filters of the vocabulary, one filter per word length.  An edit
changes a rolling hash by a simple sum, so forms are looked up without being spelled out.  Only the few forms that a
filter lets pass are joined with the vocabulary, which removes its errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.staging import staged

ship_with_tasks(__name__)

#: Letters that words are made of, besides A to Z: those of Latin-1.
LATIN = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))))
#: Words of this length and longer share a filter.
LONGEST = 64
#: A block of a filter is one 64-bit number; this many words share one on average, and each sets five bits.
WORDS_A_BLOCK = 4
FEWEST_BLOCKS = 64
#: Words in the filters that are broadcast at once (two bytes each); a larger vocabulary takes several passes.
WORDS_A_PASS = 8_000_000
#: Forms that a task looks up at once.
FORMS = 1 << 20
BASE = 0x9E3779B97F4A7C15
UNDO = pow(BASE, -1, 1 << 64)


def powers(n: int) -> np.ndarray:
    out = np.full(n + 1, BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def codes_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def rolling_hash(codes: np.ndarray) -> np.ndarray:
    return (codes * powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a word's hash falls in a filter: a number that gives the block, and the bits set there."""
    x = hashes ^ (hashes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    bits = np.zeros_like(x)
    for i in range(5):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * i)) & np.uint64(63))
    return x >> np.uint64(32), bits


def by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Each length and the places of its words."""
    lengths = words.str.len().to_numpy()
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(places):
            yield int(lengths[places[0]]), places


@F.pandas_udf(T.StructType().add("hash", T.LongType()).add("place", T.LongType()).add("bits", T.LongType()))
def word_marks(words: pd.Series) -> pd.DataFrame:
    out = np.zeros((len(words), 3), np.uint64)
    for _, at in by_length(words):
        out[at, 0] = rolling_hash(codes_of(words.iloc[at].tolist()))
    out[:, 1], out[:, 2] = marks(out[:, 0])
    return pd.DataFrame(out.view(np.int64), columns=["hash", "place", "bits"])


class Filters:
    """One blocked Bloom filter per word length."""

    def __init__(self, sizes: np.ndarray, rows: pd.DataFrame):
        self.sizes = sizes.astype(np.uint64)
        self.starts = np.cumsum(sizes) - sizes
        self.blocks = np.zeros(int(sizes.sum()), np.uint64)
        self.blocks[self.starts[rows["shard"]] + rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        shard = min(length, LONGEST)
        if not self.sizes[shard]:
            return np.zeros(hashes.shape, bool)
        place, bits = marks(hashes)
        return self.blocks[int(self.starts[shard]) + (place % self.sizes[shard]).astype(np.int64)] & bits == bits


def build_filters(words: DataFrame) -> Filters:
    """Filters of the given words (columns ``word``, ``place``, ``bits``); their number bounds what reaches the driver."""
    sharded = words.withColumn("shard", F.least(F.length("word"), F.lit(LONGEST)))
    sizes = np.zeros(LONGEST + 1, np.int64)
    for r in sharded.groupBy("shard").count().collect():  # a row per length
        sizes[r.shard] = max(FEWEST_BLOCKS, r["count"] // WORDS_A_BLOCK)
    block = F.pmod("place", F.get(F.array(*[F.lit(int(s)) for s in sizes]), F.col("shard")))
    rows = sharded.groupBy("shard", block.alias("block")).agg(F.bit_or("bits").alias("bits"))
    return Filters(sizes, rows.toPandas())


def passing_forms(words: DataFrame, filters: Filters, letters: str) -> DataFrame:
    """``word``, ``n`` and the ``form_hash`` of each shorter or replaced form that the filters let pass.

    Of two words that differ by a replaced letter, the one with the greater letter makes the form, so a pair is met once.
    Most letters of a text are among the first of the alphabet, so this makes fewer forms than the other way round.  A
    character outside the alphabet, which no form can contain, is replaced by the greater letters instead.
    """
    shared = words.sparkSession.sparkContext.broadcast(filters)
    alphabet = np.array(sorted(map(ord, letters)), np.uint64)

    def forms(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and hashes of the passing forms of words of one length."""
        count, length = codes.shape
        power, whole = powers(length), rolling_hash(codes)
        for i in range(0, length, max(1, FORMS // (count * len(alphabet)))):
            part = codes[:, i:i + max(1, FORMS // (count * len(alphabet))), None]
            word, place, letter = np.nonzero((alphabet < part) == np.isin(part, alphabet))
            hashes = whole[word] + (alphabet[letter] - part[word, place, 0]) * power[i + place]
            found = shared.value.may_hold(length, hashes)
            yield word[found], hashes[found]
        before = np.cumsum(codes * power[:-1], axis=1, dtype=np.uint64)
        shorter = before - codes * power[:-1] + (whole[:, None] - before) * np.uint64(UNDO)
        first = np.concatenate((np.ones((count, 1), bool), codes[:, 1:] != codes[:, :-1]), axis=1)  # of equal letters in a row, one is left out
        word, place = np.nonzero(shared.value.may_hold(length - 1, shorter) & first)
        yield word, shorter[word, place]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, at in by_length(batch["word"]):
                step = max(1, FORMS // (length * len(alphabet)))
                for i in range(0, len(at), step):
                    some = batch.iloc[at[i:i + step]]
                    for word, hashes in forms(codes_of(some["word"].tolist())):
                        yield some.iloc[word].assign(form_hash=hashes.view(np.int64))

    return words.select("word", "n").mapInPandas(look_up, "word string, n long, form_hash long")


def near_words(words: DataFrame, letters: str = LATIN) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for each ordered pair of near words (input: distinct ``word``, ``n``)."""
    marked = staged(words.where("word <> ''").select("word", "n", word_marks("word").alias("m")).select("word", "n", "m.*"), "word_marks")
    passes = max(1, -(-marked.count() // WORDS_A_PASS))
    met = []
    for k in range(passes):
        part = marked.where(F.pmod("hash", F.lit(passes)) == k)
        met.append(passing_forms(marked, build_filters(part), letters).where(F.pmod("form_hash", F.lit(passes)) == k))
    targets = marked.select(F.col("hash").alias("form_hash"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = staged(reduce(DataFrame.unionByName, met).join(targets, "form_hash").where(F.levenshtein("word", "near", 1) == 1).drop("form_hash"), "near_words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def ends_of_chains(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``): the last word when forms are followed.

    Each round doubles the length of the chains that are followed to their end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = staged(roots.join(ahead, "root", "left"), "word_chains")
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            return roots


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words with enough characters and occurrences (input: a row per occurrence).

    Short words count as no occurrence.  A filter on the length would be pushed below the expressions that make the
    words, and every word would be made several times.
    """
    counts = words.groupBy("word").agg(F.count_if(F.length("word") >= min_length).alias("n"))
    return counts.where(F.col("n") >= max(min_count, 1))


def words_of(text: Column, min_length: int = 1) -> Column:
    """Array of the maximal runs of Latin-1 letters with at least ``min_length`` characters; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """The word with A to Z in lower case and all other letters as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def group_variants(words: DataFrame, ratio: int = 2, letters: str = LATIN) -> DataFrame:
    """Each word with the ``form`` it is probably a variant of.

    ``words`` has distinct ``word`` and ``n``, its occurrences.  The form is the most frequent near word (ties: first in
    code-point order) if it is at least ``ratio`` (above 1) times as frequent, else null.  ``root`` is the end of the chain
    of forms, the word itself if it has none.  Further columns: ``n``, ``n_near`` and ``form_n``.  Null and empty words
    are left out.
    """
    words = staged(words.select("word", F.col("n").cast("long")).where("word <> ''"), "vocabulary")
    # of the most frequent near words, the smallest: the greatest of a struct would be the last
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    nearest = staged(near_words(words, letters).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best")).alias("best")), "nearest_words")
    roots = ends_of_chains(nearest.where("best IS NOT NULL").select("word", F.col("best.near").alias("form")))
    return words.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("best.near_n").alias("form_n"))
