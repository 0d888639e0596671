"""Language identification, near-duplicates and decontamination on small made-up texts."""

import contextlib
import io
import random
import re
from collections import Counter

from lakeworks.llm import decontamination, language, near_duplicates

DOCS = "doc_id long, text string, lang string, source string"


def made_up_words(seed, n, syllables):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def prose(seed, n, syllables=("ka", "lo", "mi", "ter", "su", "ran")):
    return " ".join(made_up_words(seed, n, syllables))


def test_language_held_out_accuracy_and_odd_rows(spark):
    kinds = {"xa": ("ka", "lo", "mi", "ter"), "xb": ("wün", "sch", "eg", "ip"), "xc": ("ouv", "ez", "ñi", "dra")}
    rows = [(i, prose(i, 60, kinds[k]), k, "s") for i in range(90) for k in [sorted(kinds)[i % 3]]]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(rows[:45], DOCS))
    assert set(dictionaries) == set(kinds)
    odd = [(100, None, None, None), (101, "", "xa", "s"), (102, "12 !?", "xa", "s"), (103, prose(7, 60_000, kinds["xb"]), "xb", "s"), (103, "ka", None, None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows[45:] + odd], DOCS + ", score string")
    found = language.identify_language(docs, dictionaries).collect()
    assert len(found) == 50
    assert all(r.lang_pred == r.lang and r.accepted and 0 < r.score <= 1 for r in found if r.doc_id < 100)
    by_text = {r.text: r for r in found}
    assert all(by_text[t].lang_pred == "und" and not by_text[t].accepted for t in (None, "", "12 !?"))
    assert by_text[odd[3][1]].lang_pred == "xb"


def test_language_without_labels(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language.learn_dictionaries(empty) == {}
    rows = language.identify_language(spark.createDataFrame([(1, "abc", None, None)], DOCS), {}).collect()
    assert rows[0].lang_pred == "und"


def edit_similarity(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return 1 - last[-1] / max(len(a), len(b), 1)


def near_duplicate_docs():
    rng, rows = random.Random(3), []
    for i in range(40):
        words = prose(i, 120).split()
        rows.append((10 * i, " ".join(words)))
        for j in range(i % 4):
            changed = list(words)
            for k in rng.sample(range(120), 3 * (j + 1)):
                changed[k] = f"new{i}{j}{k}"
            rows.append((10 * i + j + 1, " ".join(changed)))
    return rows


def test_near_duplicate_classes_equal_all_pairs(spark):
    rows = near_duplicate_docs()
    parent = {d: d for d, _ in rows}
    for i, (a, x) in enumerate(rows):
        for b, y in rows[i + 1:i + 4]:
            if edit_similarity(x.split(), y.split()) >= 0.8:
                parent[b] = min(parent[b], parent[a])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.first_id: r.class_id for r in classes} == parent


def with_changed_words(text, share, seed):
    words = text.split()
    for k in random.Random(seed).sample(range(len(words)), int(share * len(words))):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


def test_copies_that_resemble_only_their_original_join_it(spark):
    original = prose(700, 300)
    rows = [(500, original)] + [(i, with_changed_words(original, 0.12, i)) for i in range(501, 901)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sketches = {i: set(near_duplicates.order_sketches(near_duplicates.word_codes(t)).tolist()) for i, t in rows}
    apart = [r.first_id for r in classes if r.class_id != 500]
    assert len(classes) == 401 and not [i for i in apart if sketches[i] & sketches[500]], len(apart)


def test_pairs_down_to_the_stated_similarity_are_found(spark):
    kinds = [(10, 0.1), (14, 0.15), (20, 0.2), (25, 0.2), (60, 0.2), (300, 0.15), (300, 0.2)]
    rows = []
    for k, (words, share) in enumerate(kinds):
        for i in range(100):
            # a word of its own for each place, so that only the two texts of a pair are alike
            text = " ".join(f"w{k}x{i}x{j}" for j in range(words))
            rows += [(1000 * k + 2 * i, text), (1000 * k + 2 * i + 1, with_changed_words(text, share, 1000 * k + i))]
    middle = [f"m{j}" for j in range(10)]
    rows += [(9000, " ".join(middle)), (9001, " ".join([*middle[:5], "other", *middle[6:]]))]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    class_of = {r.first_id: r.class_id for r in classes}
    assert all(c in (i, i - i % 2) for i, c in class_of.items()) and class_of[9001] == 9000
    found = [sum(class_of[1000 * k + 2 * i + 1] == 1000 * k + 2 * i for i in range(100)) for k in range(len(kinds))]
    assert min(found) >= 90 and sum(found) >= 95 * len(kinds), found


def test_pairs_grow_with_the_texts_of_a_group(spark, monkeypatch):
    """Copies of an absent text; shared words then the same words in any order; a shared passage; pairs that share one too."""
    rng, compared, write = random.Random(1), Counter(), near_duplicates.staged

    def counted(df, name):
        out = write(df, name)
        if name == "candidates":
            compared.update({r.kind: r["count"] for r in out.groupBy((out[0] / 100_000).cast("int").alias("kind")).count().collect()})
        return out

    def words(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    def changed(text, n):
        own = dict(zip(rng.sample(range(len(text)), n), words(n)))
        return [own.get(i, w) for i, w in enumerate(text)]

    monkeypatch.setattr(near_duplicates, "staged", counted)
    pairs = []
    for size in (200, 800):
        absent, start, passage, shared, mixed = words(100), words(40), words(78), words(60), words(60)
        rows = [(i, changed(absent, 12)) for i in range(size)]
        rows += [(100_000 + i, start + rng.sample(mixed, 60)) for i in range(size)] + [(200_000 + i, passage + words(22)) for i in range(size)]
        for i in range(0, size, 2):
            text = shared + words(40)
            rows += [(300_000 + i, text), (300_001 + i, changed(text, 15))]
        compared.clear()
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
        class_of = {r.first_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
        assert Counter(class_of[i] for i in range(size)).most_common(1)[0][1] >= 0.98 * size
        assert all(class_of[k + i] == k + i for i in range(size) for k in (100_000, 200_000))
        assert sum(class_of[300_001 + i] == 300_000 + i for i in range(0, size, 2)) >= 0.48 * size
        pairs.append(dict(compared))
    assert all(pairs[1][kind] < 6 * pairs[0][kind] for kind in range(4)), pairs


def test_only_texts_with_a_common_sketch_are_spelled(spark, monkeypatch):
    """Thirty texts without a like, a text in two copies, and one that resembles it; ids may repeat."""
    write, written = near_duplicates.staged, {}

    def watched(df, name):
        return written.setdefault(name, write(df, name))

    monkeypatch.setattr(near_duplicates, "staged", lambda df, name: watched(df, name) if name in ("sketches", "grouped_texts") else write(df, name))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(50))) for i in range(30)]
    text = prose(40, 50)
    rows += [(40, text), (41, text), (42, with_changed_words(text, 0.04, 1)), (42, None)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.first_id: r.class_id for r in classes} == {i: i for i in range(30)} | {40: 40, 42: 40}
    assert "letters" not in written["sketches"].columns
    assert sorted((r.node, len(r.letters)) for r in written["grouped_texts"].collect()) == [(40, 50), (42, 50)]


def test_texts_are_not_moved_to_find_those_to_spell(spark, monkeypatch):
    """Without small tables to broadcast, the whole texts still meet no shuffle; only letters do."""
    write, plans = near_duplicates.staged, {}

    def watched(df, name):
        said = io.StringIO()
        with contextlib.redirect_stdout(said):
            df.explain("formatted")
        plans.setdefault(name, said.getvalue())
        return write(df, name)

    monkeypatch.setattr(near_duplicates, "staged", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.near_duplicate_classes(spark.createDataFrame(near_duplicate_docs(), "doc_id long, text string"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans["grouped_texts"])
    assert any("digest#" in columns for columns in moved) and not any("text#" in columns for columns in moved), moved


def test_every_remaining_pair_of_a_group_is_compared(spark):
    """Texts with even ids could all be alike; they are in one group, in three blocks, each in a class of its own."""
    rng = random.Random(6)
    texts = [(i, 10, [7] * 16 if i % 2 == 0 else [rng.getrandbits(64) - 2**63 for _ in range(16)]) for i in range(120)]
    facts = spark.createDataFrame(texts, "node long, words int, parities array<long>")
    apart = spark.createDataFrame([(1, i, i, 3) for i in range(120)], "key long, node long, root long, blocks long")
    pairs = near_duplicates.remaining_pairs(apart, facts, 0.8).collect()
    assert sorted((min(p), max(p)) for p in pairs) == [(a, b) for a in range(0, 120, 2) for b in range(a + 2, 120, 2)]


def test_words_alone_tell_long_texts_with_a_common_passage_apart(spark):
    """Texts of 700 words with 180 of their own, repeated words among them, are never alike; those with 130 changed words may be."""
    rng = random.Random(8)
    passage = [f"p{rng.randrange(250)}" for _ in range(520)]
    rows = [(i, " ".join(passage + [f"q{rng.randrange(2000)}" for _ in range(180)])) for i in range(40)]
    rows += [(100 + i, with_changed_words(rows[i][1], 0.185, i)) for i in range(40)]
    s = near_duplicates.sketch("text")
    texts = spark.createDataFrame(rows, "node long, text string").select("node", s.alias("s")).select("node", "s.words", near_duplicates.word_parities("s.letters").alias("parities"))
    apart = texts.selectExpr("1L AS key", "node", "node AS root", "1L AS blocks")
    pairs = {(min(p), max(p)) for p in near_duplicates.remaining_pairs(apart, texts, 0.8).collect()}
    assert {(i, 100 + i) for i in range(40)} <= pairs
    assert sum(b < 100 for _, b in pairs) < 40, len(pairs)


def test_one_of_each_class_stays(spark):
    rows = [(i, t, "x", "y") for i, t in near_duplicate_docs()]
    odd = [(900, None), (901, None), (902, ""), (903, ""), (904, "word"), (904, "word"), (None, "lone text"), (905, prose(99, 30_000))]
    docs = spark.createDataFrame(rows + [(i, t, None, None) for i, t in odd], "doc_id long, text string, digest string, node string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect())
    assert ids == [-1, *range(0, 400, 10), 900, 901, 902, 904, 905]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_overlaps_tolerate_changed_words(spark):
    items = [(1, prose(500, 30)), (2, prose(501, 20)), (3, "too short"), (4, None)]
    changed = items[0][1].split()
    changed[9] = changed[20] = "other"
    docs = [(1, f"{prose(1, 50)} {items[0][1].upper()}, {prose(2, 9)}"), (2, f"{prose(3, 40)} {' '.join(changed)}"), (3, prose(4, 80)),
            (4, None), (5, ""), (6, items[1][1]), (6, items[1][1]), (7, " ".join(items[0][1].split()[:8])), (8, "too short")]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, seed int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pairs = {(r.doc_id, r.item_id, r.matched) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert pairs == {(1, 1, 30), (2, 1, 28), (6, 2, 20), (8, 3, 2)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 7]
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_with_every_allowed_change(spark):
    items = {n: [f"i{n}x{j}" for j in range(n)] for n in (1, 4, 5, 9, 10, 11, 13, 14)}
    docs, expected = [], set()
    for n, words in items.items():
        allowed = 0 if n < 5 else 1 if n < 10 else 2
        for places in [(), *((i,) for i in range(n)), *((i, j) for i in range(n) for j in range(i))]:
            text = ["other" if k in places else w for k, w in enumerate(words)]
            docs.append((len(docs), " ".join(["before", *text, "after"])))
            if len(places) <= allowed:
                expected.add((docs[-1][0], n, n - len(places)))
    found = decontamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.matched) for r in found.collect()} == expected


def test_every_passage_with_two_changed_words_is_found(spark):
    item = [f"i{j}" for j in range(30)]
    docs = []
    for i in range(13):
        for j in range(i):
            passage = item[8:21]
            passage[i] = passage[j] = "other"
            docs.append((len(docs), " ".join(["before", *passage, "after"])))
    found = decontamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert found.count() == len(docs) == 78
