"""Searches over vectors against brute force, on small vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from notaflow.llm import blocks, hard_negatives as negatives_module
from notaflow.llm.hard_negatives import Heaps, hard_negatives, strassen
from notaflow.llm.nearest import nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with many ties, one shorter one, and rows that can't take part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (np.round(centres[i % 4] + rng.normal(size=12) / 2, 1) / 4).tolist(), i % 4, "s", 0) for i in range(300)]
    rows += [(300 + i, rows[i][1], i % 4, "copy", 0) for i in range(40)]
    rows += [(400, [0.5] * 7, 1, None, None), (401, None, 1, None, None), (402, [math.nan] * 12, 1, None, None)]
    rows += [(403, [math.inf] + [0.0] * 11, 1, None, None), (404, [None] * 12, 1, None, None), (None, [0.1] * 12, 1, None, None)]
    rows += [(410, [0.1] * 12, None, None, None), rows[0], (450, [-1.0] * 12, 2, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def scores(vectors, scale, with_label):
    """Ids, labels and all inner products of the rows that take part."""
    rows = {r["vec_id"]: r for r in vectors.collect() if r["embedding"] and r["vec_id"] is not None}
    rows = {i: r for i, r in rows.items() if all(x is not None and math.isfinite(x) for x in r["embedding"])}
    ids = sorted(i for i, r in rows.items() if r["label"] is not None or not with_label)
    whole = np.zeros((len(ids), 12), dtype=np.int64)
    for line, i in zip(whole, ids):
        line[: len(rows[i]["embedding"])] = [math.floor(scale * x) for x in rows[i]["embedding"]]
    return ids, [rows[i]["label"] for i in ids], whole @ whole.T


def test_nearest_rows_equal_all_scores(vectors):
    ids, _, products = scores(vectors, 1024, with_label=False)
    expected = {}
    for q, own in zip(ids, products):
        if q % 10 == 0:
            best = sorted((-s, i) for s, i in zip(own.tolist(), ids) if i != q)[:7]
            expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, start=1)}
    found = nearest_by_inner_product(vectors, F.col("vec_id") % 10 == 0, k=7, pivots=6)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()} == expected


def test_hard_negatives_equal_all_scores(vectors):
    ids, labels, products = scores(vectors, 256, with_label=True)
    expected = set()
    for a, label, own in zip(ids, labels, products):
        if a % 10 == 0:
            others = sorted((-s, i, other == label) for s, i, other in zip(own.tolist(), ids, labels) if i != a)
            for p, positive, _ in [row for row in others if row[2]][:5]:
                inside = [(s, i) for s, i, same in others if not same and -50 * p <= -100 * s <= -95 * p][:3]
                expected |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, start=1)}
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected


def test_results_do_not_depend_on_tiles_and_blocks(vectors, monkeypatch):
    queries = F.col("vec_id") % 10 == 0
    whole = [sorted(job(vectors, queries).collect()) for job in (nearest_by_inner_product, hard_negatives)]
    monkeypatch.setattr(blocks, "TILE_ROWS", 11)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 70)
    monkeypatch.setattr(negatives_module, "SLICE_ROWS", 9)
    assert [sorted(job(vectors, queries).collect()) for job in (nearest_by_inner_product, hard_negatives)] == whole


def test_empty_tables_and_few_rows(vectors):
    for job in (nearest_by_inner_product, hard_negatives):
        assert job(vectors.limit(0), F.lit(True)).count() == 0
        assert job(vectors.where("vec_id = 1"), F.lit(True)).count() == 0
    assert nearest_by_inner_product(vectors.where("vec_id in (1, 2, 3)"), F.lit(True)).count() == 6


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 90), (33, 17, 65), (100, 1, 100), (0, 20, 20)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 25), 1 << 25, shape[:2]), rng.integers(-(1 << 25), 1 << 25, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_heaps_merge_in_any_order():
    rng = np.random.default_rng(2)
    values, ids, allowed = rng.integers(0, 9, (5, 60)), np.arange(60), rng.random((5, 60)) < 0.7
    whole = Heaps.empty(4).push(values, allowed, ids)
    parts = [Heaps.empty(4).push(values[:, p], allowed[:, p], ids[p]) for p in np.array_split(rng.permutation(60), 7)]
    merged = Heaps.empty(4)
    for part in parts:
        merged = merged.merge(part)
    assert all((getattr(merged, c) == getattr(whole, c)).all() for c in ("search", "score", "row"))
