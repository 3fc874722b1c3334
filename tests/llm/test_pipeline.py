"""The corpus pipeline stage by stage; documents and labels are made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline

RUDE = ["grumblefink", "snotwhistle", "dungpate"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(900)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: make(rng.randint(60, 200)) for i in range(200)}
    for i in range(0, 60, 2):
        mixed = texts[i].split()[:80] + rng.choices(RUDE, k=9)
        texts[i] = " ".join(rng.sample(mixed, len(mixed)))
    passage = "\n".join(make(15) for _ in range(5))
    texts |= {300: f"{make(90)}\n{passage}", 301: f"{passage}\n{make(90)}", 302: texts[101], 303: texts[101] + " tail", 304: None, 305: "", 306: make(9000)}
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "abc"[i % 3] if i % 10 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i < 60 and i % 2 == 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    toxic = set(range(0, 60, 2))
    assert len(toxic & set(kept["toxicity"])) <= 2 and {304, 305, 306, *range(61, 200)} - set(kept["toxicity"]) == set()
    assert set(kept["line dedup"]) == set(kept["toxicity"])
    assert len(kept["line dedup"][301].split()) == 90 and kept["line dedup"][300] == kept["toxicity"][300]
    assert kept["line dedup"][302] == "" and 101 in kept["near dedup"], "a whole copy is emptied"
    assert {302, 304, 305} & set(kept["near dedup"]) == {302}, "texts without words are one group"
    assert set(kept["mixing"]) <= set(kept["near dedup"]) and all(t.split() for t in kept["mixing"].values())


def test_sequences_hold_whole_ids(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    ends = [np.frombuffer(bytes(p["ids"]), "<u4")[-1] for p in pieces if p["start"] + p["length"] == p["doc_tokens"]]
    assert set(ends) == {2}
