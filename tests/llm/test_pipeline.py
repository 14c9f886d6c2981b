"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

# Columns beyond those of a corpus have names that operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, "
          "component_id string, runs string, words string")


def prose(seed, n=200):
    """Random words of letters in sentences; made up for the test."""
    vocabulary = random.Random(0)
    words = ["".join(vocabulary.choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 8)) for i in range(600)]
    rng = random.Random(seed)
    return [rng.choice(words) + "." * (i % 12 == 11) for i in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    near = prose(1)
    near[100] = "changed"
    question = prose(50, 30)
    texts = {
        1: " ".join(prose(1)), 2: " ".join(near), 3: " ".join(prose(1)),  # One group.
        4: " ".join(prose(4)[:100] + question + prose(4)[100:]),  # Holds a benchmark passage.
        5: " ".join(prose(5)) + " Write to made.up@example.com today.",  # An invented address.
        6: None, 7: "", 8: "Too short.", 9: "again and " * 200,  # Poor texts.
        10: " ".join(prose(10, 3000)),
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "made up", len(t or ""), "x", "x", "x", "x") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", " ".join(question)), ("q2", None)], "item_id string, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r for r in docs.collect()}
    left = [{1, 2, 3, 4, 5, 10}, {1, 4, 5, 10}, {1, 5, 10}, {1, 5, 10}]
    for (name, stage), ids in zip(P.STAGES[:-1], left, strict=True):
        docs = P.written(stage(spark, docs, folder), "stage")
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns, name
        assert set(rows) == ids and docs.count() == len(ids), name
        changed = {i for i, r in rows.items() if r != before[i]}
        assert changed == ({5} if name == "personal data" else set()), name
    assert "made.up@example.com" not in rows[5].text
    assert rows[5].text.startswith(" ".join(prose(5)))


def test_whole_run(spark, folder):
    packed = P.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {1, 5, 10}
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
