"""Sharding, mixing, token files and web archives on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import archives, mixing, shards, token_files
from lakeworks.llm.files import open_folder


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    expected, rooms = {}, []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        b = min(fits)[1] if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[b] -= sizes[i]
        expected[i] = b
    assert shards.best_fit_decreasing(sizes, 100) == [expected[i] for i in range(300)]
    assert len(set(shards.pack_into(sizes, 7))) == 7


def test_shards_are_even_whole_and_numbered(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 400) + str(i % 150)) for i in range(600)]
    rows += [(1000 + i, "hot" * 40) for i in range(600)] + [(5000, None), (5001, None), (None, "y"), (7, "x"), (7, "x")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, slot string")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    out = shards.shard_groups(docs, F.col("text"), size, F.col("doc_id"), 4).collect()
    assert len(out) == len(rows)
    slots, size_of, places = defaultdict(list), Counter(), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        size_of[r.shard] += len(r.text or "") + 1
        places[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == [0, 1, 2, 3] and max(size_of.values()) < 1.05 * min(size_of.values())
    assert all(len(s) == 1 for t, s in places.items() if t != "hot" * 40)
    assert shards.shard_groups(docs.limit(0), F.col("text"), size, F.col("doc_id"), 4).count() == 0


def test_targets_are_shared_again_above_the_cap():
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.capped_targets([10, 190], [9, 1], 3) == [30, 170]
    assert mixing.capped_targets([0, 0], [1, 1], 3) == [0, 0] and mixing.capped_targets([], [], 3) == []


def test_quotas_are_exact_and_even():
    quotas = mixing.split_quotas([100, 7, 0, 53], 5, seed=1)
    assert quotas.sum(axis=1).tolist() == [100, 7, 0, 53] and quotas.sum(axis=0).tolist() == [32] * 5


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, s, rng.randint(1, 50)) for i, s in enumerate(["a"] * 300 + ["b"] * 500 + ["c"] * 40 + [None] * 200)] + [(None, "a", 5), (1, "a", 5), (2000, "zero", 0)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, size long, target int")
    out = mixing.plan_mix(docs, "source", F.col("size"), F.col("doc_id"))
    first = sorted(map(str, out.collect()))
    assert first == sorted(map(str, mixing.plan_mix(docs, "source", F.col("size"), F.col("doc_id")).collect()))
    taken, target = Counter(), {}
    for r in out.collect():
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and len(r.shards) == r.copies
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(taken[s] == pytest.approx(t, rel=0.02, abs=10) for s, t in target.items())
    assert mixing.draw_mix(out, F.col("doc_id")).count() == sum(r.copies for r in out.collect())
    assert mixing.plan_mix(docs.limit(0), "source", F.col("size"), F.col("doc_id")).count() == 0


@pytest.mark.parametrize("bits", [1, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip_at_any_place(tmp_path, bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150_001).astype(np.uint32)
    system, folder = open_folder(str(tmp_path))
    writer = token_files.TokenWriter(system.open_output_stream(f"{folder}/a"), bits)
    for part in np.array_split(ids, 7):
        writer.add(part)
    writer.close()
    reader = token_files.TokenReader(system.open_input_file(f"{folder}/a"))
    for start, count in ((0, 150_001), (65_530, 20), (150_000, 1), (3, 0), (65_536, 65_536)):
        assert (reader.read(start, count) == ids[start:start + count]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["two words. And, more", None, "", " lead", "a  b\n\nc", "tab\tx\0y", "Ünï's 12, 3", "日本。 語.", "long " * 40_000]
    docs = spark.createDataFrame([(100 - i, t, "f") for i, t in enumerate(texts)] + [(100, "two", "f")], "doc_id long, text string, file string")
    index = token_files.write_token_files(docs, path, str(tmp_path), partitions=3).collect()
    system, folder = open_folder(str(tmp_path))
    tokenizer, expected, start = token_files.Tokenizer.from_file(path), Counter(), 0
    for text in [*texts, "two"]:
        expected[tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (0,)] += 1
    found = Counter()
    for r in sorted(index, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
        found[tuple(token_files.TokenReader(system.open_input_file(f"{folder}/{r.file}")).read(r.first, r.n_tokens).tolist())] += 1
    assert found == expected and [r.doc_id for r in sorted(index, key=lambda r: r.start)] == sorted(r.doc_id for r in index)


def test_archive_round_trip_through_the_index(spark, tmp_path):
    same, other = "é" * 600, "b" * 999
    pages = [(1, "http://A.example.com/x?q=1", same), (2, "http://b.example.com/", same), (3, None, same), (4, "http://b.example.com/", other), (5, "nonsense\nline", other),
             (6, "http://b.example.com/", None), (None, "http://c.example.net", ""), (7, "http://b.example.com/z", "c" * 300_000)]
    pages += [(10 + i, "http://hot.example.com/", f"page {i}") for i in range(5000)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, length int")
    folder = str(tmp_path)
    captures = archives.write_archives(df, folder)
    index = archives.write_capture_index(captures, folder, partitions=3)
    rows = archives.read_records(archives.look_up(captures.select("key"), index, folder), folder).collect()
    expected = sorted((str(p), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 3) if p in (1, 2) else ("response", None))) for p, _, h in pages)
    assert sorted((str(r.page_id), *r[1:]) for r in rows) == expected
    one = spark.createDataFrame([("com,example,b)/",), ("com,example,none)/",), (None,)], "key string")
    assert sorted(r.page_id for r in archives.read_records(archives.look_up(one, index, folder), folder).collect()) == [2, 4, 6]
    empty = archives.write_archives(df.limit(0), folder)
    assert archives.look_up(one, archives.write_capture_index(empty, folder), folder).count() == 0
