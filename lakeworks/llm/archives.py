"""Web archives (WARC) with a two-level capture index.

Tasks write pages as gzip-compressed records.  The captures' reversed-host keys are then sorted into index
files of compressed blocks; each file ends with a sparse directory that holds the first key of every block.
A lookup searches the directory, reads one block, and reads the record's byte range from its archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.llm.files import new_file, open_folder
from lakeworks.operators.staging import staged
from lakeworks.session import work_dir
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

BLOCK_LINES = 2000
CAPTURE = "key string, file string, at long, length long"


def url_key(url: Column) -> Column:
    """Host labels in reverse, then the rest: ``http://a.example.com/x`` is ``com,example,a)/x``; empty for null."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)(.*)$"
    host = F.lower(F.regexp_extract(url, parts, 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))
    return F.coalesce(F.regexp_replace(key, r"[\t\r\n]", " "), F.lit(""))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the payload's length and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's headers, the HTTP headers and the payload (empty for a revisit)."""
    head, rest = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record under ``folder``; returns the captures (key, file, byte range).

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest id is a response and the
    others revisit it.  Null html is an empty payload; a null url has the empty key.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), url_key(F.col(url_col)).alias("key"),
                         F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = staged(pages.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    # the repeated payloads grow with the pages, so they are joined by sorting at every size
    pages = pages.join(repeated.hint("merge"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, at = None, 0
        for batch in batches:
            if out is None:
                name, system, path = new_file(folder, ".warc.gz")
                out = system.open_output_stream(path, compression=None)
            lengths = []
            for page, url, html, other in zip(batch["page"], batch["url"], batch["html"], batch["refers_to"]):
                data = record(page and int(page), url, html.encode(), other and int(other), date)
                out.write(data)
                lengths.append(len(data))
            yield pd.DataFrame({"key": batch["key"], "file": name, "at": at + np.cumsum([0, *lengths[:-1]]), "length": lengths})
            at += sum(lengths)
        if out is not None:
            out.close()

    rows = pages.select(F.col("page_id").cast("string").alias("page"), "url", "key", "html", "refers_to")  # text keeps null ids apart
    return staged(rows.mapInPandas(write, CAPTURE), "captures")


def write_capture_index(captures: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Sort captures by key into index files; returns one row a file: ``index_file``, ``first_key``, ``last_key``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, at, blocks, last = None, 0, [], ""
        for batch in batches:
            if out is None:
                name, system, path = new_file(folder, ".cdx")
                out = system.open_output_stream(path, compression=None)
            for i in range(0, len(batch), BLOCK_LINES):
                rows = batch.iloc[i:i + BLOCK_LINES]
                data = gzip.compress("\n".join(map("{}\t{}\t{}\t{}".format, rows["key"], rows["file"], rows["at"], rows["length"])).encode(), 6, mtime=0)
                out.write(data)
                blocks.append((rows["key"].iloc[0], at, len(data)))
                at, last = at + len(data), rows["key"].iloc[-1]
        if out is not None:
            directory = gzip.compress(json.dumps(blocks).encode(), mtime=0)
            out.write(directory + len(directory).to_bytes(8, "little"))
            out.close()
            yield pd.DataFrame({"index_file": [name], "first_key": [blocks[0][0]], "last_key": [last]})

    count = partitions or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(count, "key", "file", "at").sortWithinPartitions("key", "file", "at")
    return staged(ordered.mapInPandas(write, "index_file string, first_key string, last_key string"), "index_files")


def look_up(keys: DataFrame, index_files: DataFrame, folder: str) -> DataFrame:
    """All captures of each distinct ``key`` of ``keys``, found through the index."""
    files = index_files.collect()  # one row an index file
    files.sort(key=lambda f: (f.first_key, f.last_key))
    firsts, lasts = [f.first_key for f in files], [f.last_key for f in files]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, files[i].index_file) for key in batch["key"]
                     for i in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
            yield pd.DataFrame(found, columns=["key", "index_file"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name, block = None, None
        for batch in batches:
            found = []
            for key, index_file in zip(batch["key"], batch["index_file"]):
                if index_file != name:
                    name, block, file = index_file, None, system.open_input_file(f"{path}/{index_file}")
                    size = file.size()
                    length = int.from_bytes(file.read_at(8, size - 8), "little")
                    blocks = json.loads(gzip.decompress(file.read_at(length, size - 8 - length)))
                    starts = [b[0] for b in blocks]
                # a key may begin in the block before the first one that starts with it
                for i in range(max(0, bisect.bisect_left(starts, key) - 1), bisect.bisect_right(starts, key)):
                    if i != block:
                        block, lines = i, [x.split("\t") for x in gzip.decompress(file.read_at(blocks[i][2], blocks[i][1])).decode().split("\n")]
                        line_keys = [x[0] for x in lines]
                    found += lines[bisect.bisect_left(line_keys, key):bisect.bisect_right(line_keys, key)]
            rows = pd.DataFrame(found, columns=["key", "file", "at", "length"])
            yield rows.astype({"at": "int64", "length": "int64"})

    chosen = keys.select("key").where("key IS NOT NULL").distinct().mapInPandas(choose, "key string, index_file string")
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chosen.repartition(tasks, "index_file").sortWithinPartitions("index_file", "key").mapInPandas(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the byte range of each capture; payload length and digest of a revisit are those of the full payload."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name = None
        for batch in batches:
            found = []
            for file_name, at, length in zip(batch["file"], batch["at"], batch["length"]):
                if file_name != name:
                    name, file = file_name, system.open_input_file(f"{path}/{file_name}")
                fields, http, payload = parse_record(file.read_at(length, at))
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record at {at} of {name}")
                page, other = (fields.get(x, "").removeprefix("<urn:page:").rstrip(">") for x in ("WARC-Record-ID", "WARC-Refers-To"))
                found.append((page, int(http["Content-Length"]), base64.b32decode(digest).hex(), kind, other))
            yield pd.DataFrame(found, columns=["page", "payload_bytes", "payload_digest", "record_type", "other"])

    # a given number of tasks: the rows are small, what they point to is not
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = captures.repartition(tasks, "file").sortWithinPartitions("file", "at").mapInPandas(
        read, "page string, payload_bytes long, payload_digest string, record_type string, other string")
    return rows.select(F.expr("try_cast(page AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.expr("try_cast(other AS bigint)").alias("refers_to"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index them, and read every record back by looking up the pages' addresses."""
    folder = work_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    index_files = write_capture_index(write_archives(pages, folder), folder)
    return read_records(look_up(pages.select(url_key(F.col("url")).alias("key")), index_files, folder), folder)
