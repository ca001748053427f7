"""The corpus pipeline on a small made-up corpus with one planted case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline


def lines(seed, n=6):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(5000)}" for _ in range(20)) for _ in range(n)]


def store(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    good = {i: lines(i) for i in range(60)}
    question = lines(900, 1)[0]
    good[60] = [" ".join(good[1])]  # no line of document 1, but all its words
    good[61] = lines(61) + good[2][:3]  # holds a passage of document 2
    good[62] = lines(62, 2) + [question] + lines(63, 1)
    bad = {i: [f"{line} *** ###" * 2 for line in lines(i)] for i in range(100, 160)}
    rows = [(i, "\n".join(t), "en", "s", 0) for i, t in (good | bad).items()] + [(200, None, None, None, None), (201, "", "en", "s", 0)]
    store(spark, tmp_path, rows, [*((i, 1) for i in good), *((i, 0) for i in bad)], [(1, question)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert {0, *range(2, 60), 61} <= ids and len(ids & {1, 60}) == 1 and not ids & {62, *bad, 200, 201}
    assert all(len(r.ids) == r.length for r in found)
    fill = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    store(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
