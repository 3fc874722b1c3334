"""Duplicate removal against brute force, on small rows made up for the tests."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from notaflow.llm.components import connected_components
from notaflow.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, may_repeat
from notaflow.llm.line_dedup import remove_repeated_passages
from notaflow.llm.simhash import _links, near_duplicates, one_of_each_group, simhash
from notaflow.session import materialize

SCHEMA = "doc_id long, text string, row string, cuts int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty and blank texts, one long text, and columns named like internal ones."""
    rng = random.Random(1)
    base = words(rng, 300)
    near = [base.replace(word, "x", 1) for word in base.split()[:40:4]]
    texts = [base, *near, base, None, "", " \n ", None, words(rng, 30_000), "one", "one  ", "tie"]
    texts += [words(rng, 60) for _ in range(20)]
    rows = [(i, t, "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, base, "r", None)], SCHEMA)


def test_exact_duplicates_agree_with_sql(spark, docs):
    found = exact_duplicates(docs.where("doc_id is not null").distinct())
    documents = docs.where("doc_id is not null").distinct().toPandas()
    with duckdb.connect() as db:
        db.register("documents", documents)
        expected = db.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_repeated_texts_pass_the_filter(spark):
    digests = spark.range(50_000).selectExpr("id as doc_id", "sha2(string(if(id % 1000 = 0, id % 7000, id)), 256) as text_sha256")
    copies = digests.groupBy("text_sha256").count().where("count > 1").selectExpr("sum(count)").first()[0]
    assert may_repeat(digests).where("maybe").count() == copies == 50


def test_exact_duplicates_of_repeated_rows_and_missing_ids(docs):
    base = [r for r in exact_duplicates(docs).collect() if r["keep_id"] == 0]
    assert sorted((r["doc_id"] is None, r["kept"]) for r in base) == [(False, False), (False, True), (False, True), (True, False)]
    assert {r["group_size"] for r in base} == {4}


def test_near_duplicate_groups_agree_with_all_pairs(docs):
    found = [r for r in near_duplicates(docs).collect() if r["doc_id"] is not None]
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if np.bitwise_count(np.array([prints[a] ^ prints[b]]).view(np.uint64))[0] <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert len(set(group.values())) < len(group)


def test_one_document_of_each_group_stays(docs):
    groups = {r["component_id"] for r in near_duplicates(docs).collect()} - {None}
    stayed = one_of_each_group(docs)
    assert stayed.columns == docs.columns
    assert {r["doc_id"] for r in stayed.collect()} == groups | {None}


def test_fingerprint_of_short_texts():
    assert simhash(None, 4) == simhash(" \t", 4) == 0
    assert simhash("One Two", 4) == simhash("one  two", 4) != simhash("two one", 4)


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 160)}}


def test_repeated_passage_stays_once_wherever_it_stands(spark):
    rng = random.Random(2)
    passage = [words(rng, 20) for _ in range(4)]
    short = words(rng, 12)
    own = [[words(rng, 9) for _ in range(rng.randint(1, 5))] for _ in range(40)]
    texts = ["\n".join([*o[:2], short, *passage, "", *o[2:]]) for o in own] + ["\n".join([short, words(rng, 70)]) for _ in own]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert found[0]["text"] == texts[0]
    for i, own_lines in enumerate(own[1:], start=1):
        left = found[i]["text"].split("\n")
        assert not set(left) & set(passage) and set(own_lines) <= set(left)
        assert found[i]["removed_words"] in (80, 92)
    assert all(found[i]["text"] == texts[i] for i in range(40, 80)), "a short common line is no passage"


def test_exactly_the_lines_of_repeated_passages_are_cut(spark):
    """Against all pairs of places, on texts of few different lines, copied with lines inserted and left out."""
    rng = random.Random(4)
    common = [words(rng, n) for n in (1, 2, 3, 8, 12, 20, 55)]
    lines = [[rng.choice(common) for _ in range(rng.randint(3, 12))] for _ in range(12)]
    passage = [words(rng, 12) for _ in range(12)]
    lines += [passage, [*passage[:6], words(rng, 5), *passage[6:]], [*passage[:4], *passage[5:]], [words(rng, 60), "tail"]]
    lines += [[*lines[-1], "other end"], [line for pair in zip(passage, common) for line in pair]]
    found = remove_repeated_passages(spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(lines)], "doc_id long, text string"))
    places = [(d, i) for d, text in enumerate(lines) for i in range(len(text))]
    cut = set()
    for d, i in places:
        for e, k in (p for p in places if p < (d, i)):
            n = 0
            while i + n < len(lines[d]) and k + n < len(lines[e]) and lines[d][i + n] == lines[e][k + n]:
                n += 1
            if sum(len(line.split()) for line in lines[d][i : i + n]) >= 50:
                cut |= {(d, i + m) for m in range(n)}
    rows = found.collect()
    assert {(r["doc_id"], i) for r in rows for c in r["removed_lines"] for i in range(c["first_line"], c["last_line"] + 1)} == cut
    assert {r["doc_id"]: r["removed_words"] for r in rows} == {
        d: sum(len(line.split()) for i, line in enumerate(text) if (d, i) in cut) for d, text in enumerate(lines)
    }
    assert all((13, i) in cut for i in range(13) if i != 6) and (13, 6) not in cut


def test_common_lines_in_an_order_of_their_own_stay(spark):
    rng = random.Random(6)
    common = [words(rng, 15) for _ in range(6)]
    texts = [*[f"{line}\n{words(rng, 9)}" for line in common], "\n".join(common)]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(texts))


def test_passages_of_odd_rows(docs, spark):
    found = remove_repeated_passages(docs)
    assert found.count() == docs.count()
    by_id = {r["doc_id"]: r["text"] for r in found.collect()}
    original = {r["doc_id"]: r["text"] for r in docs.collect()}
    changed = {i for i in original if by_id[i] != original[i]}
    assert changed == {11}, "only the exact copy of a one-line text repeats its line"
    assert by_id[11] == ""
    assert remove_repeated_passages(docs.limit(0)).count() == exact_duplicates(docs.limit(0)).count() == near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_keys_are_never_broadcast(spark, capsys):
    stored = materialize(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))
    links = _links(stored, 4)
    links.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert links.count() == 0


def test_dropped_documents_are_never_broadcast(docs, capsys):
    one_of_each_group(docs).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
