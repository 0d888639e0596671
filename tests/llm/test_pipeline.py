"""The corpus pipeline over small made-up tables."""

import random

import corpus_pipeline

KINDS = {"xa": ("ka", "lo", "mi", "ter"), "xb": ("wün", "sch", "eg", "ip")}
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "score double, target double, shards string, copies int, lang_pred string, row string, words string")


def prose(seed, n, syllables):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n))


def run(spark, folder, rows, benchmark):
    extra = (0.5, 7.0, "s", 9, "old", "r", "w")
    spark.createDataFrame([(i, t, lang, source, 1, *extra) for i, t, lang, source in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(folder))
    assert out.columns == [c.split()[0] for c in COLUMNS.split(", ")] + ["shard", "slot"]
    found = out.collect()
    assert all(tuple(r)[5:12] == extra for r in found)
    return found


def test_stages_take_effect_and_keep_other_columns(spark, tmp_path):
    rows = [(i, prose(i, 60, KINDS[k]), k, f"s{i % 3}") for i in range(90) for k in [sorted(KINDS)[i % 2]]]
    item = prose(500, 30, KINDS["xa"])
    words = rows[0][1].split()
    odd = [(100, None, None, None), (101, "", "xa", "s0"), (102, rows[1][1], "xb", None), (103, " ".join([*words[:30], "other", *words[31:]]), None, "s1"),
           (104, f"{prose(7, 30, KINDS['xa'])} {item}", "xa", "s1"), (5, rows[5][1], "xb", "s2"), (105, prose(8, 20_000, KINDS["xb"]), None, None)]
    found = run(spark, tmp_path, rows + odd, [(1, item), (2, None)])
    ids = {r.doc_id for r in found}
    assert not ids & {100, 101, 102, 103, 104} and len(ids) > 20
    texts = dict((i, t) for i, t, _, _ in rows + odd)
    assert all(r.text == texts[r.doc_id] for r in found)
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
