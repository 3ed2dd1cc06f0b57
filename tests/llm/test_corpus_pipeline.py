"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def prose(n: int) -> str:
    return " ".join("".join(random.choices(["the", "ing", "tion", "and", "er"], k=3)) for _ in range(n))


def test_only_near_duplicates_are_dropped(spark):
    random.seed(1)
    a, b, c, d, e = (prose(80) for _ in range(5))
    # Texts without an id, two texts under one id, and copies of some under other ids.
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (3, e), (3, e), (4, a)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.collect()) == sorted([(0, b), (1, c), (1, d), (3, e), (4, a)])


def test_leaks_are_dropped_by_text(spark, tmp_path):
    random.seed(2)
    clean, leak = prose(80), prose(80)
    spark.createDataFrame([("x", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en") for i in (None, 1) for t in (clean, leak)], SCHEMA)
    got = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert [r["text"] for r in got] == [clean, clean]


def labelled(spark, n: int, label: bool = True):
    """Made-up prose in two languages."""
    random.seed(3)
    parts = {"en": ["the", "ing", "tion", "and"], "de": ["sch", "ung", "keit", "ein"]}
    rows = [(i, " ".join("".join(random.choices(parts[k], k=3)) for _ in range(60)), k if label else None) for i, k in enumerate(random.choices(list(parts), k=n))]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_unlabelled_documents_stay(spark):
    rows, docs = labelled(spark, 50, label=False)
    odd = spark.createDataFrame([(90, None, None), (91, "", None), (92, "12 !", None), (93, rows[0][1], None), (None, "é", None)], SCHEMA)
    got = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), "")
    assert sorted((r["doc_id"] or -1) for r in got.collect()) == sorted([*range(1, 50), 93, -1, -1])  # 0 and null


def test_foreign_texts_go(spark):
    rows, docs = labelled(spark, 1500)
    # Made-up texts in alphabets that no labelled one has, and short ones that say little.
    foreign = ["Съешь же ещё этих мягких французских булок да выпей чаю. " * 4, "敏捷的棕色狐狸跳过了懒狗。" * 20]
    odd = spark.createDataFrame([(9000 + i, t, None) for i, t in enumerate([*foreign, None, "", "the", rows[0][1]])], SCHEMA)
    got = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), "").collect()}
    assert got == {r[0] for r in rows} | {9004, 9005}


def test_whole_pipeline(spark, tmp_path):
    rows, _ = labelled(spark, 300, label=False)
    leak = prose(80)
    mail = f"{rows[2][1]} write to ann@mail.example now"  # a made-up address
    texts = [(i, t, None) for i, t, _ in rows] + [(500, rows[0][1], None), (501, leak, None), (502, None, None), (503, "", None), (504, mail, None)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {500, 501, 502, 503}.isdisjoint(got) and {0, 1, 3, 299} <= got and (2 in got) != (504 in got)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    masked = {r["doc_id"]: r["text"] for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert masked[504] == mail.replace("ann@mail.example", "[EMAIL]") and masked[502] is None and masked[503] == "" and masked[0] == rows[0][1]
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == len(texts)
