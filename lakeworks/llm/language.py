"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed once with every dictionary;
the language whose dictionary gives the smallest output wins.  The margin to the runner-up is the
score, and a text long enough to show a margin that shows none is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

LEVEL = 5
BLOCK_BYTES = 4096
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    return NOT_LETTERS.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       excerpts: int = 128, excerpt_chars: int = 2000) -> dict[str, bytes]:
    """One dictionary per language: pieces of at most ``excerpts`` labelled texts, from places fixed by the id hash.

    The texts are those with the smallest id hash in each of ``excerpts`` slots, so the sample is
    bounded by languages x ``excerpts`` x ``excerpt_chars`` characters, spread over the table, and
    the same on every run.  Rows without a label or without letters teach nothing.
    """
    rows = labelled.select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("pick"), F.col(text_col).alias("text")
    ).where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").withColumn("slot", F.pmod("pick", F.lit(excerpts)))
    picks = rows.groupBy("lang", "slot").agg(F.min("pick").alias("pick"))
    start = F.pmod("pick", F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1).cast("int") + 1
    sample = (
        rows.join(F.broadcast(picks), ["lang", "slot", "pick"])  # at most languages x excerpts rows
        .groupBy("lang", "slot").agg(F.min(F.substring(F.col("text"), start, F.lit(excerpt_chars))).alias("text"))
        .orderBy("lang", "slot").collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row.lang, []).append(letters_only(row.text))
    return {lang: "\n".join(parts).encode() for lang, parts in texts.items()}


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def identify_language(df: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                      min_margin: float = 0.01, min_bytes: int = 200) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row.

    A null text, or one without letters, is ``und`` with score 0 and not accepted.  Other texts get
    the best language; they are rejected if they have ``min_bytes`` or more and the margin is below
    ``min_margin``.  Shorter texts cannot show a margin and are accepted.  The whole text counts:
    long ones are compressed in blocks, so the dictionary keeps mattering.  Columns of the same
    names are replaced.  Without any dictionary every text is ``und``.
    """
    langs = sorted(dictionaries)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = [_compressor(dictionaries[x]) for x in langs]
        for texts in batches:
            out = []
            for text in texts:
                plain = letters_only(text) if text else ""
                if not compressors or not any(map(str.isalpha, plain)):
                    out.append(("und", 0.0, False))
                    continue
                data = plain.encode()
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
                order = sorted(range(len(sizes)), key=sizes.__getitem__)
                best, second = sizes[order[0]], sizes[order[min(1, len(order) - 1)]]
                margin = 1 - best / second if len(order) > 1 else 1.0
                out.append((langs[order[0]], margin, len(data) < min_bytes or margin >= min_margin))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    found = df.withColumn("_found", identify(F.col(text_col)))
    return found.withColumns({x: F.col("_found")[x] for x in ("lang_pred", "score", "accepted")}).drop("_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; two thirds of the labelled documents teach, one third is held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    dictionaries = learn_dictionaries(docs.where("NOT coalesce(held_out, false)"))
    return identify_language(docs.select("doc_id", "text", "held_out"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")
