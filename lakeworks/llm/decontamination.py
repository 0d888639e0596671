"""Find benchmark text in training documents with spaced seeds.

A seed hashes the words at a few fixed offsets and skips the ones between, so a hit survives changes
at the skipped places.  Seeds of the benchmark and of the documents are joined; each hit fixes how the
two texts line up, and the aligned words around it decide.  Short items have few seeds or none; they are cut into
one piece more than words may differ, so that one piece is always whole.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

#: Word offsets that each seed reads.
MASKS = ((0, 1, 2, 4, 7, 10), (0, 3, 5, 6, 9, 10), (0, 2, 3, 6, 7, 10))
SPAN = 11
#: Items of up to so many words are also looked for by pieces.
SHORT = 14
#: Benchmark seeds broadcast at once (two longs and an int each); a larger benchmark takes several passes.
SEEDS_A_PASS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of letters and digits; empty for null."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)))


def seeds(df: DataFrame, words: str) -> DataFrame:
    """One row per word position and mask: all columns but ``words``, then ``pos`` and ``seed``."""
    def at(i: Column) -> Column:
        return F.struct(i.alias("pos"), *[
            F.xxhash64(F.lit(m), *[F.get(words, i + o) for o in mask]).alias(f"s{m}") for m, mask in enumerate(MASKS)])

    places = F.when(F.size(words) >= SPAN, F.transform(F.sequence(F.lit(0), F.size(words) - SPAN), at))
    keep = [c for c in df.columns if c != words]
    each = df.select(*keep, F.inline(places))
    return each.select(*keep, "pos", F.explode(F.array(*[f"s{m}" for m in range(len(MASKS))])).alias("seed"))


def item_pieces(items: DataFrame, window: int, similarity: float) -> DataFrame:
    """The pieces of short items: ``item_key``, ``item_pos``, ``length`` and ``seed``."""
    width = F.least(F.lit(window), F.size("item_words"))
    windows = items.where(F.size("item_words").between(1, SHORT)).select(
        "item_key", "item_words", width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("item_words") - width)).alias("start"))
    parts = (F.col("width") - F.ceil(F.lit(similarity) * F.col("width") - 1e-9) + 1).cast("int")
    cut = windows.withColumn("parts", F.least(parts, "width")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first, last = (F.floor((F.col("part") + k) * F.col("width") / F.col("parts")).cast("int") for k in (0, 1))
    return cut.select("item_key", "item_words", (F.col("start") + first).alias("item_pos"), (last - first).alias("length")).select(
        "item_key", "item_pos", "length", F.xxhash64(F.slice("item_words", F.col("item_pos") + 1, F.col("length"))).alias("seed")).distinct()


def runs_of_length(docs: DataFrame, length: int) -> DataFrame:
    """All runs of ``length`` words: ``doc_key``, ``pos`` and ``seed``."""
    places = F.when(F.size("words") >= length, F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
        i.alias("pos"), F.xxhash64(F.slice("words", i + 1, F.lit(length))).alias("seed"))))
    return docs.select("doc_key", F.inline(places))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text", window: int = 13, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    They share one if, lined up by a seed hit, ``window`` consecutive words of the item (all of it, if
    shorter) equal the document's in at least the share ``similarity``.  Columns: ``doc_key`` (hash of id
    and text), ``doc_id``, ``item_id`` and ``matched``, the most equal words of the item in one alignment.
    Null and empty texts match nothing; repeated rows give one pair.
    """
    docs = staged(docs.select(F.xxhash64(id_col, text_col).alias("doc_key"), F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words")), "document_words")
    items = benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col(item_text)).alias("item_words")).distinct()
    keyed = items.select("item_id", "item_words", F.xxhash64("item_words").alias("item_key"))
    pieces = staged(item_pieces(keyed, window, similarity), "benchmark_pieces")
    wanted = staged(seeds(keyed, "item_words").select("seed", "item_key", F.col("pos").alias("item_pos"))
                    .unionByName(pieces.drop("length")).distinct(), "benchmark_seeds")
    passes = max(1, -(-wanted.count() // SEEDS_A_PASS))
    of_docs = seeds(docs.select("doc_key", "words"), "words")
    for row in pieces.select("length").distinct().collect():  # at most SHORT lengths
        of_docs = of_docs.unionByName(runs_of_length(docs, row.length).select(of_docs.columns))
    hits = None
    for k in range(passes):
        part = wanted.where(F.pmod("seed", F.lit(passes)) == k)  # at most about SEEDS_A_PASS rows
        found = of_docs.join(F.broadcast(part), "seed").select("doc_key", "item_key", (F.col("pos") - F.col("item_pos")).alias("shift"))
        hits = found if hits is None else hits.unionByName(found)
    hits = staged(hits.distinct(), "benchmark_hits")

    hit = docs.join(hits.select("doc_key").distinct(), "doc_key", "left_semi")  # only these documents' words move
    aligned = hits.join(items.withColumn("item_key", F.xxhash64("item_words")), "item_key").join(hit, "doc_key")
    same = F.transform("item_words", lambda w, i: (F.coalesce(F.get("words", i + F.col("shift")) == w, F.lit(False))).cast("int"))
    width = F.least(F.lit(window), F.size("item_words"))
    windows = F.transform(F.sequence(F.lit(1), F.size("item_words") - width + 1),
                          lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, b: a + b))
    return (
        aligned.withColumn("same", same).where(F.array_max(windows) >= F.lit(similarity) * width)
        .groupBy("doc_key", "doc_id", "item_id")
        .agg(F.max(F.aggregate("same", F.lit(0), lambda a, b: a + b)).alias("matched"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    found = staged(find_overlaps(docs, benchmark, id_col, text_col).select("doc_key").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs[id_col], docs[text_col]) == found["doc_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item it contains, with the number of equal words."""
    found = find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "matched")
