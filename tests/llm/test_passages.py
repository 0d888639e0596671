"""Repeated passages and fingerprints on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import chunks, repeats, sketches

SHARED = " ".join(f"word{i * 7919 % 1000}" for i in range(70))


def noise(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choices("abcdeé ñ\n", k=n))


def texts():
    rows = [(i, noise(i, 900)) for i in range(12)]
    rows += [(20, noise(20, 333) + SHARED + noise(21, 500)), (21, noise(22, 78) + SHARED), (22, SHARED[3:] + noise(23, 10)),
             (23, noise(1, 900)), (24, noise(2, 450) + "!" + noise(2, 900)[450:]), (25, "ab" * 900), (26, None), (27, ""), (28, "short"), (28, "short"),
             (29, noise(30, 300) + noise(30, 300)), (30, noise(31, 250)), (30, noise(31, 250)), (None, noise(3, 199))]
    return rows


def test_repeated_bytes_equal_brute_force(spark):
    rows = texts()
    seen = Counter(b[i:i + 200] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - 199))
    expected = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((str(doc), len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_spans int")
    out = repeats.remove_repeats(docs)
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out.collect()]
    assert sorted(got) == sorted(expected)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_groups_of_a_plain_string():
    text = np.frombuffer((b"x" * 5 + b"abcdefghijkl" * 3 + b"q" + b"cdefghijklab" + b"\xff"), np.uint8)
    data, found = text.tobytes(), repeats.repeated_windows(text, 12)
    windows = Counter(data[i:i + 12] for i in range(len(data) - 12))
    assert [windows[data[i:i + 12]] > 1 for i in range(len(data) - 12)] == found[:len(data) - 12].tolist()


def test_chunks_survive_insertions():
    text = noise(5, 20_000).encode()
    moved = text[:9000] + b"inserted" + text[9000:]

    def parts(data):
        ends = chunks.cuts(np.frombuffer(data, np.uint8)).tolist()
        assert ends[-1] == len(data)
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    assert b"".join(parts(text)) == text and all(p.decode() for p in parts(text))
    assert len(set(parts(text)) - set(parts(moved))) <= 4
    assert max(map(len, parts(b"ab" * 9000))) <= chunks.LONGEST + 4


def test_passages_of_earlier_documents_are_cut(spark):
    docs = spark.createDataFrame([(*r, 1) for r in texts()], "doc_id long, text string, start int")
    runs = {(r.doc_id, r.first_id) for r in chunks.repeated_runs(docs).collect()}
    assert {(21, 20), (22, 20), (23, 1), (24, 2)} <= runs
    assert not {d for d, _ in runs} & {*range(12), 20, 26, 27, 28, 30}
    out = {r.doc_id: r.text for r in chunks.without_repeats(docs).collect()}
    assert len(out[23]) < 100 and out[26] is None and out[27] == "" and out[5] == noise(5, 900)
    assert chunks.repeated_runs(docs.limit(0)).count() == 0


def test_fingerprints_estimate_shared_shingles(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:2000])), (4, "other words of quite another text"), (5, ""), (6, None), (7, "two words"), (7, "two words")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, words int")
    prints = sketches.add_fingerprint(docs, "text", "print")
    pairs = prints.alias("a").crossJoin(prints.alias("b"))  # eight small rows
    a, b = F.col("a.print"), F.col("b.print")
    got = {(r[0], r[1]): (r[2], r[3]) for r in pairs.select("a.doc_id", "b.doc_id", sketches.resemblance(a, b), sketches.containment(a, b)).collect()}
    assert got[1, 2] == (1, 1) and got[7, 7] == (1, 1) and got[5, 6] == (1, 1) and got[1, 4] == (0, 0) and got[1, 5] == (0, 0)
    assert got[3, 1][1] == 1 and got[1, 3] == pytest.approx((0.5, 0.5), abs=0.05)


def test_next_row_across_blocks(spark):
    keys = sorted(random.Random(1).sample(range(-20_000, 90_000), 300))
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys], "key long, text string")
    out = {r.key: r.next_text for r in sketches.with_next(rows, "key", ["text"], lambda df: df).collect()}
    assert out == {k: f"t{n}" for k, n in zip(keys, keys[1:] + keys[:1])}


def test_short_texts_that_are_copies_are_repeats(spark):
    rows = [(1, "a short text"), (2, "a short text"), (3, "another text"), (4, "a short text")]
    runs = chunks.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.length, r.first_id) for r in runs} == {(2, 0, 12, 1), (4, 0, 12, 1)}


def plain_runs(rows, min_bytes):
    """Repeated runs chunk by chunk, in the order of ids; ids are unique, but rows may repeat."""
    first, runs = {}, []
    for doc, text in sorted({r for r in rows if r[0] is not None and r[1]}):
        data, at, run = text.encode(), 0, None
        for end in chunks.cuts(np.frombuffer(data, np.uint8)).tolist():
            chunk = data[at:end]
            if chunk in first:
                run = run or [doc, at, 0, doc, 0]
                run[2:] = run[2] + len(chunk), min(run[3], first[chunk]), run[4] + 1
            if run and (chunk not in first or end == len(data)):
                runs += [tuple(run)] if run[2] >= min_bytes or run[2] == len(data) else []
                run = None
            first.setdefault(chunk, doc)
            at = end
    return sorted(runs)


def test_repeated_runs_equal_a_plain_search(spark):
    rows = texts() + [(40, noise(50, 1400)), (41, noise(50, 1400)), (41, noise(50, 1400)), (42, noise(50, 700) + noise(51, 100) + noise(50, 1400)[700:]), (43, "ab cd")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, length string")
    for least in (1, 100):
        found = chunks.repeated_runs(docs, min_bytes=least).select("doc_id", "start", "length", "first_id", "chunks").collect()
        assert sorted(map(tuple, found)) == plain_runs(rows, least)
    assert (41, 0, len(noise(50, 1400).encode()), 40) in {r[:4] for r in map(tuple, found)}


def test_two_texts_with_one_id_lose_only_their_own_repeats(spark):
    one, two = noise(60, 600), "é" * 3 + noise(61, 300)
    docs = spark.createDataFrame([(1, one), (2, two + one), (2, "ü" + noise(62, 500))], "doc_id long, text string")
    left = sorted(r.text for r in chunks.without_repeats(docs).collect())
    assert one in left and "ü" + noise(62, 500) in left
    assert any(t.startswith(two[:250]) and len(t) < 450 for t in left)


def test_parts_of_a_text_are_never_called_foreign(spark):
    words = [f"w{i * 31}" for i in range(400)]
    rows = [(" ".join(words[i:i + 8]), " ".join(words)) for i in range(0, 390, 3)]
    df = sketches.add_fingerprint(sketches.add_fingerprint(spark.createDataFrame(rows, "part string, whole string"), "part", "a"), "whole", "b")
    shares = [r[0] for r in df.select(sketches.containment(F.col("a"), F.col("b"))).collect()]
    assert set(shares) == {1.0, None} and shares.count(1.0) > len(rows) / 2
