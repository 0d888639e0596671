"""Spelling variants against a brute-force comparison of all words, on small made-up vocabularies."""

import random

import pytest
from pyspark.sql import functions as F

from lakeworks.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=2):
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit_apart(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("a_pass", [spelling.WORDS_A_PASS, 150])
def test_equals_brute_force(spark, monkeypatch, a_pass):
    monkeypatch.setattr(spelling, "WORDS_A_PASS", a_pass)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abéÿÀ", k=rng.randint(1, 6))): rng.choice([3, 4, 6, 9, 20, 50, 200]) for _ in range(600)}
    counts |= {"x" * 90: 3, "x" * 91: 10, "x" * 45 + "y" + "x" * 45: 40, "z" * 5000: 5, "z" * 4999: 12}
    words = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(3)
    found = spelling.group_variants(words).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == brute_force(counts)


def test_long_chain_of_forms(spark):
    """Each word is a letter longer and twice as frequent as the one before, so the chain takes all of them."""
    counts = {"ab" * 3 + "cdefghijklmnop"[:i]: 3 * 2 ** i for i in range(14)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == brute_force(counts)


def test_words_and_odd_rows(spark):
    rows = [(1, "Été, ÉTÉS12Straße don't ×÷ Ωmega"), (2, None), (3, ""), (3, "été"), (4, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = docs.select(spelling.words_of(docs.text, 3).alias("w")).collect()
    assert [w.w for w in words] == [["Été", "ÉTÉS", "Straße", "don", "mega"], [], [], ["été"], ["a" * 100_000]]
    lower = docs.limit(1).select(spelling.lower_ascii(docs.text)).first()[0]
    assert lower.startswith("Été, ÉtÉs12straße")
    one = spark.createDataFrame([("kalom",), ("kalom",), ("kalom",), ("kal",), (None,)] + [("kalo",)] * 7, "word string")
    assert set(map(tuple, spelling.count_words(one, 4).collect())) == {("kalom", 3), ("kalo", 7)}
    assert [tuple(r) for r in spelling.group_variants(spelling.count_words(one, 5)).collect()] == [("kalom", None, "kalom", 3, 0, None)]
    assert spelling.group_variants(spark.createDataFrame([(None, 3), ("", 4)], "word string, n long")).collect() == []


def test_counted_words_are_made_once(spark):
    texts = spark.createDataFrame([("KALOM kalom kal",), ("kal Kal",), ("",), (None,)], "text string")
    split = texts.select(F.explode(F.split("text", " ")).alias("word")).unionByName(spark.createDataFrame([(None,)] * 3, "word string"))
    words = split.select(spelling.lower_ascii(F.col("word")).alias("word"))
    for min_count, expected in [(0, {("kalom", 2)}), (2, {("kalom", 2)}), (3, set())]:
        assert set(map(tuple, spelling.count_words(words, 5, min_count).collect())) == expected
    made = texts.select(spelling.lower_ascii(F.col("text")).alias("word"))
    assert spelling.count_words(made)._jdf.queryExecution().executedPlan().toString().count("translate(") == 1


def test_greater_letters_are_replaced(spark):
    def forms(words):
        marked = spark.createDataFrame([(w, 3) for w in words], "word string, n long").select("word", "n", spelling.word_marks("word").alias("m")).select("word", "n", "m.*")
        return {r.word for r in spelling.passing_forms(marked, spelling.build_filters(marked), spelling.LATIN).collect()}

    assert forms(["kalob", "kalom"]) == {"kalom"} and forms(["kalom", "kalöm"]) == {"kalöm"}
    assert forms(["kal0m", "kalom"]) == {"kal0m"}  # no form can contain the digit
    near = spelling.near_words(spark.createDataFrame([(w, 3) for w in ("kal0m", "kalom", "kal1m", "kalΩm")], "word string, n long"))
    assert {(r.word, r.near) for r in near.collect()} == {("kal0m", "kalom"), ("kalom", "kal0m"), ("kal1m", "kalom"), ("kalom", "kal1m")}
