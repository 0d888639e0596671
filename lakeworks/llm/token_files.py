"""Token ids in packed binary files with random access.

A file holds ids of as many bits as the vocabulary needs, in blocks of equal id counts, and ends with the
blocks' offsets.  Any range of ids is read by seeking to its blocks, and numpy unpacks a block at once.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.llm.files import new_file, open_folder
from lakeworks.operators.staging import staged
from lakeworks.session import work_dir
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

BLOCK_IDS = 1 << 16
CACHED_WORDS = 500_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):  # whole bytes need no shifting
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return each @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


class TokenWriter:
    """Appends ids to a stream; ``close`` writes the offsets, the number of ids and of blocks, and the width."""

    def __init__(self, stream, bits: int) -> None:
        self.stream, self.bits, self.waiting, self.held, self.count, self.offsets = stream, bits, [], 0, 0, [0]

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.count += len(ids)
        if self.held >= BLOCK_IDS:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._write(ready[i:i + BLOCK_IDS])
            self.waiting, self.held = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.stream.write(np.array([*self.offsets, self.count, len(self.offsets), self.bits], "<u8").tobytes())
        self.stream.close()


class TokenReader:
    """Reads any range of ids of a file that ``TokenWriter`` wrote; the last block stays unpacked."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        self.count, blocks, self.bits = map(int, np.frombuffer(file.read_at(24, size - 24), "<u8"))
        self.offsets = np.frombuffer(file.read_at(8 * blocks, size - 24 - 8 * blocks), "<u8").astype(int)
        self.block, self.ids = -1, np.zeros(0, np.uint32)

    def _block(self, i: int) -> np.ndarray:
        if i != self.block:
            data = self.file.read_at(self.offsets[i + 1] - self.offsets[i], self.offsets[i])
            self.block, self.ids = i, unpack(data, self.bits, min(BLOCK_IDS, self.count - i * BLOCK_IDS))
        return self.ids

    def read(self, start: int, count: int) -> np.ndarray:
        parts = [np.zeros(0, np.uint32)]
        while count > 0:
            i, at = divmod(start, BLOCK_IDS)
            parts.append(self._block(i)[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts)


class WordEncoder(dict):
    """Encodes texts word by word and remembers the ids of words seen lately.

    Byte-level vocabularies never join text across a single space or line end between two words, so a text
    with only such white space is the sum of its words.  Any other text is encoded whole: what lies between
    its separators is not a word, and has the value None here.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer, self.model, self.older = Tokenizer.from_str(model), model, {}
        self.merge = self.tokenizer.model.tokenize

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        """Learn a word, with the space before it if there is one."""
        if piece in self.older:
            ids = self.older[piece]
        else:
            word = piece[1:] if piece[:1] == " " else piece
            if word.isalpha():  # letters are never split before merging
                ids = array("I", [t.id for t in self.merge(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
            elif word[-1:] in (".", ",") and word[:-1].isalpha():
                ids = self[piece[:-1]] + self[word[-1]]
            else:
                ids = self._ids(piece) if piece == "\n" or word.split() == [word] else None
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > CACHED_WORDS:  # words in use come back from the older half
            self.older = dict(self)
            self.clear()
        try:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in text else [""]
            return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")
        except TypeError:
            return np.frombuffer(self._ids(text), "<u4")


def process_encoder(model: str) -> WordEncoder:
    """The encoder of this Python worker, which Spark uses for many tasks: known words stay known."""
    state = sys.modules.setdefault("lakeworks_worker_state", types.ModuleType("lakeworks_worker_state"))
    encoder = getattr(state, "encoder", None)
    if encoder is None or encoder.model != model:
        encoder = state.encoder = WordEncoder(model)
    return encoder


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, and write all ids to files under ``folder`` in id order.

    Returns one row per row of ``docs``: ``doc_id``, ``file``, ``first`` (place in the file), ``n_tokens`` and
    ``start`` (ids of all documents before it).  A null text is empty; null ids come first; rows with equal
    ids are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    bits = max(1, (max(end_id + 1, Tokenizer.from_str(model.value).get_vocab_size()) - 1).bit_length())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, end = process_encoder(model.value), None, np.array([end_id], "<u4")
        part = TaskContext.get().partitionId()
        for batch in batches:
            if writer is None:
                name, system, path = new_file(folder, ".ids")
                writer = TokenWriter(system.open_output_stream(path), bits)
            counts, first = [], writer.count
            for text in batch["text"]:
                ids = encoder.encode(text)
                writer.add(ids)
                writer.add(end)
                counts.append(len(ids) + 1)
            firsts = first + np.cumsum([0, *counts[:-1]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "file": name, "first": firsts, "n_tokens": counts})
        if writer is not None:
            writer.close()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(count, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    written = staged(ordered.mapInPandas(write, "doc_id long, part int, file string, first long, n_tokens long"), "token_index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return written.join(F.broadcast(offsets), "part").select(  # one row a partition
        "doc_id", "file", "first", "n_tokens", (F.col("offset") + F.col("first")).alias("start"))


def read_token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read the ids of each row of ``index`` from its file and add ``ids_crc32`` (of 32-bit little-endian ids)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(batch["file"], batch["first"], batch["n_tokens"]):
                if file != name:
                    name, reader = file, TokenReader(system.open_input_file(f"{path}/{file}"))
                sums.append(zlib.crc32(reader.read(first, count).astype("<u4").tobytes()))
            yield batch.assign(ids_crc32=np.array(sums, np.int64))

    return index.mapInPandas(read, "doc_id long, file string, first long, n_tokens long, start long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into packed files and read back where each one lies and a checksum of its ids."""
    folder = work_dir(spark, "token_files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(read_table(spark, data_dir, "documents"), vocabulary, folder)
    return read_token_digests(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
