"""Near-duplicate documents by order min-hashing.

A sketch picks, by a seeded hash, the smallest few of a text's word runs, each labelled with its
occurrence number, and keeps them in text order.  Two texts with a common sketch share words *and* their
order, which is what edit distance measures.  Among the texts of one sketch and of similar length, each is aligned with
the one that has most in common with all others.  Those that differ from it may still resemble each other: they also
get sketches of the word runs that it lacks.  In rounds, every text then meets another class's text for each of its
sketches, and classes join, until no text of a sketch finds a link.  The number of these pairs grows with the number of texts,
not with its square.  At the end all texts of a sketch that are still in different classes are compared, so no link between them is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.components import connected_components
from lakeworks.operators.prefilter import likely_matches
from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

#: Sketches of each kind: these find over 95 % of the pairs of 20 words or more that align to 0.8.
SKETCHES = 40
#: Words in a run, runs in a sketch, and the least and most words of the texts that get such sketches.  One changed
#: word spoils all runs across it, so short texts use single words; both kinds cover the lengths between.
KINDS = ((1, 3, 1, 24), (3, 2, 16, None))
#: Bits that tell unlike texts apart before they are aligned.
PARITIES = 4096
#: Texts of one common sketch that are put in order by a single task.
BLOCK = 1000
#: Texts that a text meets in a round for each of its sketches.
MEETINGS = 2
#: Rows of small groups that one task compares together in the end.
ROWS_TOGETHER = 8000
#: Sketches of what the best connected text of a group lacks.
OUTSIDE = 24
ODD = np.random.default_rng(5).integers(1 << 62, 1 << 63, SKETCHES + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    """One hash per white-space separated word of the lower-cased text."""
    data = np.frombuffer(text.lower().encode() + b" ", dtype=np.uint8)
    inside = np.concatenate(([False], data > 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    base = ODD[-1]
    powers = np.full(len(data), base, dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers, dtype=np.uint64)))
    # dividing by the power at the start makes a word's hash independent of its place
    undo = np.full(len(data), pow(int(base), -1, 1 << 64), dtype=np.uint64)
    np.multiply.accumulate(undo, out=undo)
    return mix((sums[ends] - sums[starts]) * undo[starts])


def order_sketches(words: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes of each kind that fits the text's length; none for a text without words."""
    kinds = [sketches_of_runs(words, run, picked) for run, picked, least, most in KINDS if least <= len(words) <= (most or len(words))]
    return np.concatenate([np.zeros(0, np.int64), *kinds])


def with_occurrence(runs: np.ndarray) -> np.ndarray:
    """One hash per run and its occurrence number, so that repeated runs differ."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(runs))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mix(runs + occurrence * ODD[-1])


def sketches_of_runs(words: np.ndarray, run: int, picked: int) -> np.ndarray:
    """``SKETCHES`` hashes, each of ``picked`` labelled runs of ``run`` words in text order."""
    n = len(words) - run + 1
    runs = np.full(n, run, np.uint64)
    for j in range(run):
        runs = mix(runs * ODD[-2] + words[j:j + n])
    labelled = with_occurrence(runs)
    out = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 20) // n)  # bounds the memory for a very long text
    take = min(picked, n)
    for i in range(0, SKETCHES, step):
        keys = labelled * ODD[i:min(i + step, SKETCHES), None]
        places = np.sort(np.argpartition(keys, take - 1, axis=1)[:, :take], axis=1)
        value = np.zeros(len(keys), np.uint64)
        for j in range(take):
            value = mix(value * ODD[-2] + labelled[places[:, j]])
        out[i:i + step] = value + np.arange(i, i + len(keys), dtype=np.uint64)
    return out.view(np.int64)


def word_letters(words: np.ndarray) -> str:
    """One letter per word (of 20,000), so that string distance counts words."""
    return (words % np.uint64(20_000) + np.uint64(0x4E00)).astype("<u2").tobytes().decode("utf-16-le")


@F.pandas_udf(T.StructType().add("sketches", T.ArrayType(T.LongType())).add("words", T.IntegerType())
              .add("letters", T.StringType()))
def sketch(texts: pd.Series) -> pd.DataFrame:
    codes = [word_codes(t or "") for t in texts]
    return pd.DataFrame({"sketches": [order_sketches(c) for c in codes], "words": [len(c) for c in codes],
                         "letters": [word_letters(c) for c in codes]})


@F.pandas_udf(T.StringType())
def spell(texts: pd.Series) -> pd.Series:
    """The letters of ``sketch`` alone."""
    return pd.Series([word_letters(word_codes(t)) for t in texts])


@F.pandas_udf(T.ArrayType(T.LongType()))
def word_parities(letters: pd.Series) -> pd.Series:
    """One bit for each of ``PARITIES`` groups of words, each occurrence in a group of its own: whether the text has an odd number of them."""
    out = []
    for text in letters:
        words = with_occurrence(np.frombuffer(text.encode("utf-16-le"), "<u2").astype(np.uint64))
        odd = np.bincount((words % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return pd.Series(out)


def could_align(a: str, b: str, similarity: float) -> Column:
    """Whether lengths and word parities allow an alignment.

    An edit changes at most two parities, and only one if it changes the length.
    """
    longer, shorter = (f(f"{a}.words", f"{b}.words") for f in (F.greatest, F.least))
    changed = F.aggregate(F.zip_with(f"{a}.parities", f"{b}.parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (shorter >= F.lit(similarity) * longer) & (changed + longer - shorter <= 2 * most_edits(longer, similarity))


def most_edits(longer: Column, similarity: float) -> Column:
    return (longer * (1 - similarity) + 1e-9).cast("int")


def by_length(shared: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``node`` and ``size`` for each sketch and each of two length classes of a text.

    Classes of the second kind reach over the borders of the first, so texts that could align share one.
    """
    at = F.log(F.col("words").cast("double")) / F.lit(-2 * math.log(similarity))
    classes = F.array(F.floor(at), -F.floor(at + 0.5) - 1)
    return shared.select("node", "size", "value", F.explode(classes).alias("length")).select(F.xxhash64("value", "length").alias("key"), "node", "size")


def pairs_with_hub(shared: DataFrame) -> DataFrame:
    """Pairs ``node``, ``hub`` of each text and the best connected text of each of its keys.

    An original shares more sketches with its copies than they do with each other, so it is the hub.  ``crowded`` marks
    the text's best connected hub, if third texts share the sketch.
    """
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    pairs = shared.join(hubs.hint("merge"), "key").where("node <> hub.node").groupBy("node", "hub").agg((F.max("size") > 2).alias("crowded"))
    best = F.max(F.when(F.col("crowded"), F.col("hub"))).over(Window.partitionBy("node"))  # a row per hub of the text
    return pairs.select("node", F.col("hub.node").alias("hub"), F.coalesce(F.col("hub") == best, F.lit(False)).alias("crowded"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def sketch_outside(letters: pd.Series, others: pd.Series) -> pd.Series:
    """Sketches of the three-word runs that another text lacks."""
    out = []
    for own, other in zip(letters, others):
        a, b = (np.frombuffer(t.encode("utf-16-le"), "<u2").astype(np.uint64) for t in (own, other))
        a, b = (x[2:] << np.uint64(32) | x[1:-1] << np.uint64(16) | x[:-2] for x in (a, b))
        lacking = a[~np.isin(a, b)]
        out.append(sketches_of_runs(mix(lacking * ODD[-1]), 1, 1)[:OUTSIDE] if len(lacking) else [])
    return pd.Series(out)


def next_of_other_classes(apart: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts with common ``keys`` in two classes, ``MEETINGS`` a text and key, others each turn.

    Texts of a key stand in an order that depends on the turn, in blocks that do too, and meet those after them.
    """
    mixed = F.xxhash64(F.lit(turn), "node")
    line = Window.partitionBy("key", "block").orderBy("order", "node")
    lined = apart.select("*", F.pmod(mixed, "blocks").alias("block"), F.xxhash64(mixed).alias("order"))
    met = [F.lead(F.struct("node", "root"), i + 1).over(line) for i in range(MEETINGS)]
    others = lined.select("key", "node", "root", F.array(*met).alias("met")).select("key", "node", F.filter("met", lambda m: m["root"] != F.col("root")).alias("met"))
    return others.select("key", "node", F.explode("met").alias("other")).groupBy(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).agg(F.collect_set("key").alias("keys"))


def keys_of_several_classes(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose key unites texts of two classes, with their ``root`` and the key's ``blocks``."""
    rooted = staged(keys.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "rooted")
    several = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low < high")
    return staged(rooted.join(several.select("key", F.ceil(F.col("size") / BLOCK).alias("blocks")).hint("merge"), "key"), "apart")


def remaining_pairs(apart: DataFrame, facts: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of texts with a common key in two classes that could align.

    The blocks of a large group meet two by two, so a task never holds the whole group.
    """
    block, last = F.pmod(F.xxhash64("node"), "blocks"), F.col("blocks") - 1
    meets = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    together = F.pmod("cell", F.lit(max(1, -(-apart.count() // ROWS_TOGETHER))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "node"])
        node, root, cell, words = (rows[c].to_numpy() for c in ("node", "root", "cell", "words"))
        parities = np.stack(rows["parities"].to_list()).view(np.uint64)
        found, first, step = [], np.arange(len(rows)), 0
        while len(first):
            step += 1
            first = first[first + step < len(rows)]
            first = first[cell[first] == cell[first + step]]
            longer, shorter = (f(words[first], words[first + step]) for f in (np.maximum, np.minimum))
            fit = (root[first] != root[first + step]) & (shorter >= similarity * longer)
            a, edits = first[fit], (longer[fit] * (1 - similarity) + 1e-9).astype(np.int64)
            a = a[np.bitwise_count(parities[a] ^ parities[a + step]).sum(axis=1) + (longer - shorter)[fit] <= 2 * edits]
            found.append(pd.DataFrame({"a": node[a], "b": node[a + step]}))
        return pd.concat(found).drop_duplicates()  # texts meet for each common sketch

    cells = apart.select("node", "root", F.explode(meets).alias("cell"))
    return cells.join(facts, "node").groupBy(together).applyInPandas(compare, "a long, b long").distinct()


def texts_of(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that have a key, so that joins do not move all other texts too."""
    return likely_matches(texts, "node", keys).join(keys.select("node").distinct(), "node", "left_semi")


def joined_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` after the classes on both sides of each link have joined."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = roots.unionByName(ends.join(roots, "node", "left_anti").withColumn("root", F.col("node")))
    a, b = (known.toDF(x, f"r{x}") for x in "ab")
    step = connected_components(links.join(a, "a").join(b, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b")))
    return staged(known.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")


def text_digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per distinct text: ``digest``, ``first_id`` (its smallest id) and ``class_id``.

    Texts whose words align to at least ``similarity`` (one minus word edits over the longer length) are
    linked, and linked texts share the smallest id of their class.  Equal texts are one row, so thousands of
    copies cost no more than one.  A null text has no row; a text without words is alone in its class.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").withColumn("digest", text_digest(F.col("text")))
    # without an id, a text is known by a hash of its digest
    node = F.coalesce("id", F.abs(F.xxhash64("digest")))
    sketched = texts.withColumn("s", sketch("text")).groupBy("digest").agg(
        F.min(node).alias("node"), F.first("s.sketches").alias("sketches"), F.first("s.words").alias("words"))
    nodes = staged(sketched.select("node", "digest", "sketches", "words"), "sketches")

    values = nodes.select("node", "words", F.explode("sketches").alias("value"))
    repeated = values.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(by_length(values.join(repeated.hint("merge"), "value"), similarity), "shared_sketches")
    # letters take more room than sketches, and most texts share no sketch and need none
    grouped = staged(texts_of(shared, nodes.select("node", "digest", "words")), "texts_to_spell")
    letters = likely_matches(texts.select("digest", "text"), "digest", grouped).select("digest", spell("text").alias("letters"))
    grouped = grouped.join(letters.groupBy("digest").agg(F.first("letters").alias("letters")), "digest").drop("digest")
    grouped = staged(grouped.withColumn("parities", word_parities("letters")), "grouped_texts")

    def described(pairs: DataFrame, a: str, b: str) -> DataFrame:
        x, y = (grouped.select(F.col("node").alias(side), F.struct("words", "parities").alias(t)) for side, t in ((a, "x"), (b, "y")))
        return pairs.join(x, a).join(y, b).withColumn("alike", could_align("x", "y", similarity)).drop("x", "y")

    def spelled(pairs: DataFrame, a: str, b: str, name: str = "candidates") -> DataFrame:
        letters, both = grouped.select("node", "words", "letters"), staged(pairs, name)
        la, lb = (likely_matches(letters.toDF(end, f"n{x}", f"l{x}"), end, both) for end, x in ((a, "a"), (b, "b")))
        both = both.join(la, a).join(lb, b)
        both = both.withColumn("band", most_edits(F.greatest("na", "nb"), similarity))
        return both.withColumn("linked", F.expr("alike AND levenshtein(la, lb, band) >= 0"))

    hubs = spelled(described(pairs_with_hub(shared), "node", "hub").where("alike OR crowded"), "node", "hub")
    met = staged(hubs.select("node", "hub", "linked", F.when(F.col("crowded") & ~F.col("linked"), F.struct("la", "lb")).alias("t"))
                 .select("node", "hub", "linked", F.when(F.col("t").isNotNull(), sketch_outside(F.coalesce("t.la", F.lit("")), F.coalesce("t.lb", F.lit("")))).alias("outside")), "met_hubs")
    roots = connected_components(met.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    outside = met.select("node", "hub", F.explode("outside").alias("value")).select(F.xxhash64("hub", "value").alias("key"), "node")
    keys = shared.select("key", "node").unionByName(outside)
    apart, turn = keys_of_several_classes(keys, roots), 0
    grouped = staged(texts_of(apart, grouped), "texts_apart")  # the others are not compared again
    while True:
        links = staged(spelled(described(next_of_other_classes(apart, turn), "a", "b").where("alike"), "a", "b").where("linked").select("a", "b", "keys"), "links")
        if links.isEmpty():
            break
        roots = joined_classes(roots, links)
        going_on = links.select(F.explode("keys").alias("key")).distinct()
        apart, turn = keys_of_several_classes(apart.join(going_on, "key", "left_semi").select("key", "node"), roots), turn + 1
    remaining = remaining_pairs(keys_of_several_classes(keys, roots), grouped.select("node", "words", "parities"), similarity).withColumn("alike", F.lit(True))
    roots = joined_classes(roots, staged(spelled(remaining, "a", "b", "remaining").where("linked").select("a", "b"), "links"))
    firsts = roots.groupBy("root").agg(F.min("node").alias("class_id"))
    classes = roots.join(firsts, "root").select("node", "class_id")
    return nodes.join(classes, "node", "left").select("digest", F.col("node").alias("first_id"), F.coalesce("class_id", "node").alias("class_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its class of near-duplicates; a null text is alone."""
    docs = read_table(spark, data_dir, "documents")
    classes = staged(near_duplicate_classes(docs), "classes")
    keyed = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    return keyed.join(classes, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id, all columns kept.

    Repeated rows (equal id and text) count as copies.  Documents without text have no duplicates; of
    those with equal ids one stays.
    """
    classes = staged(near_duplicate_classes(docs, id_col, text_col).where("first_id = class_id").select(
        F.col("digest").alias("_digest"), F.col("first_id").alias("_first")), "kept_texts")
    keyed = docs.withColumn("_digest", text_digest(F.col(text_col))).withColumn("_first", F.coalesce(id_col, F.abs(F.xxhash64("_digest"))))
    # by digest and id, so that the copies of one text spread over the tasks
    kept = keyed.join(classes.withColumn("_kept", F.lit(True)), ["_digest", "_first"], "left").where("_digest IS NULL OR _kept")
    return kept.dropDuplicates([id_col, "_digest"]).select(*docs.columns)
