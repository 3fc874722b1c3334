"""Mixing and packing keep every promise about counts; texts are made up for the tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from notaflow.llm.mixing import mix_sources, mixed_documents, permuted, shard_counts, source_targets
from notaflow.llm.packing import SETTLED, WordTokenizer, fill_windows, pack, sequence_ends

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["big"] * 60 + ["b", "c", None, "d"] * 15
    rows = [(i, " ".join(f"w{rng.randrange(500)}, Été" for _ in range(rng.randint(1, 300))), s, i) for i, s in enumerate(sources)]
    rows += [(900, None, "b", 0), (901, "", "c", 0), (902, " \n", "only blank", 0), (903, "long " * 30_000, "b", 0)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, bin int")


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, None: 90}
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    level = (1600 - 30 - 0 - 270) / 3
    assert found == pytest.approx({"a": 30, "b": 2 * level, "c": level, "d": 0, None: 270})


def test_shards_draw_exactly_the_totals():
    totals = np.array([5, 900, 0, 95])
    drawn = [shard_counts(totals, s, 10, 100, seed=3) for s in range(10)]
    assert (sum(here for _, here in drawn) == totals).all()
    assert all((before == sum((h for _, h in drawn[:s]), np.zeros(4))).all() and here.sum() == 100 for s, (before, here) in enumerate(drawn))


@pytest.mark.parametrize("length", [1, 2, 3, 64, 1000])
def test_permutation_hits_every_index_once(length):
    assert sorted(permuted(np.arange(length), length, [1, 2])) == list(range(length))


def test_mixture_meets_targets_and_repeats_no_document_too_often(docs):
    sizes, mixture = mix_sources(docs, block_words=16)
    taken = defaultdict(int)
    for r in mixture.collect():
        taken[r["doc_id"]] += r["words"]
    by_source = defaultdict(int)
    targets = {}
    for r in sizes.collect():
        assert taken[r["doc_id"]] <= 3 * r["size"]
        by_source[r["source"]] += taken[r["doc_id"]]
        targets[r["source"]] = r["target"]
    assert len(targets) == 6
    assert all(abs(by_source[s] - t) <= 32 for s, t in targets.items())
    assert sorted(mixture.collect()) == sorted(mix_sources(docs, block_words=16)[1].collect()), "the same again"


def test_mixed_texts_hold_the_words_that_were_taken(docs):
    _, mixture = mix_sources(docs)
    taken = {r["doc_id"]: r["n"] for r in mixture.groupBy("doc_id").agg({"words": "sum"}).toDF("doc_id", "n").collect()}
    mixed = mixed_documents(docs.distinct())
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: len(r["text"].split()) for r in mixed.collect()} == taken


@pytest.mark.parametrize("group_tokens", [5_000, 10_000_000])
def test_packing_is_a_round_trip(docs, group_tokens):
    rows = docs.distinct()
    pieces = pack(rows, TOKENIZER, group_tokens=group_tokens).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append((p["start"], bytes(p["ids"])))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for r in rows.collect():
        ids = np.frombuffer(b"".join(part for _, part in sorted(documents[r["doc_id"]])), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_the_sources_in_proportion():
    rng = np.random.default_rng(4)
    for shares in ([0.6, 0.3, 0.1], [0.9, 0.0, 0.1], [1.0], rng.dirichlet(np.ones(200))):
        tokens = (np.array(shares) * 900_000).astype(np.int64)
        lengths = np.diff(sequence_ends(int(tokens.sum()), 4096), prepend=0)
        owed = rng.uniform(-80, 80, len(tokens))
        taken = fill_windows(lengths, tokens, owed)
        assert (taken >= 0).all() and (taken.sum(axis=1) == lengths).all() and (taken.sum(axis=0) == tokens).all()
        full = taken[lengths == 4096]
        assert np.abs(full / 4096 - tokens / tokens.sum()).max() < 0.05


def test_packed_windows_follow_the_share_of_each_source(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["word"] * rng.randint(1, 900)), "abbcccc"[i % 7]) for i in range(600)]
    pieces = pack(spark.createDataFrame([*rows, (999, "word " * 20_000, "c")], "doc_id long, text string, source string"), TOKENIZER).collect()
    source, windows, total = {i: s for i, _, s in rows} | {999: "c"}, defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for p in pieces:
        windows[p["sequence_id"]][source[p["doc_id"]]] += p["length"]
        total[source[p["doc_id"]]] += p["length"]
    full = [w for w in windows.values() if sum(w.values()) == 4096]
    assert len(full) > 50
    assert all(abs(w[s] / 4096 - n / sum(total.values())) < 0.05 for w in full for s, n in total.items())


def test_ids_equal_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    words, tokenizer = WordTokenizer(path), Tokenizer.from_file(path)
    settled = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]) if re.match(f"[{SETTLED}]", c)]
    mixed = random.Random(5)
    texts = [
        "", " \n", "It's he'll DON'T 'tis", "ΟΔΟΣ ΣΑΣ.", "<|endoftext|> as text", "split\x1cby\x1fcontrols", "x" * 50_000,
        *[f"a{c}b {c} 1{c}'s" for c in settled[::7]],
        *["".join(mixed.choices("aesrtvmld'' 12.!?\n\tΣİßÅ\u0301\u0327\u3000漢か", k=40)) for _ in range(2_000)],
    ]
    wrong = [t for t in texts if np.frombuffer(words.encode(t), "<u4").tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_rest_is_cut_into_powers_of_two():
    assert sequence_ends(4096 + 5, 4096).tolist() == [4096, 4100, 4101]
    assert sequence_ends(0, 4096).tolist() == []


def test_empty_tables(docs):
    assert pack(docs.limit(0), TOKENIZER).count() == mixed_documents(docs.limit(0)).count() == 0
