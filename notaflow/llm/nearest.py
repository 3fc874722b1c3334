"""Exact search for the vectors with the highest inner products, with a table of distances to pivots.

Vectors get one more component that gives all of them the same length, so the
highest inner product is the shortest distance. The distances of every vector to some pivots are
stored. By the triangle inequality they bound a query's distance to each
candidate from below. Candidates are scored in the order of this bound, until no bound
left can beat what has been found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.blocks import against_all, best_rows, matrix, whole_vectors
from notaflow.session import materialize

#: Rows that pivots are chosen from.
PIVOT_SAMPLE = 2000
#: Candidates scored before the stopping rule is looked at again.
STEP_ROWS = 1024


def far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the rows, each as far as possible from those before it."""
    chosen, nearest = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(n, len(rows)):
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return rows[chosen]


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 32) -> DataFrame:
    """The ``k`` other rows with the highest inner product for every query row, exactly.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; other columns are
    ignored. Components are multiplied by ``scale`` and rounded down. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. Rows without id or vector, or with null or non-finite
    components, take no part, and neither do rows that repeat an id, except the
    least of them. Shorter vectors count as filled up with zeros. With fewer
    than ``k`` other rows, all are returned.
    """
    rows = materialize(whole_vectors(vectors.select("vec_id", "embedding"), "embedding", scale), "vectors")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    longest, width = rows.agg(F.max(squares), F.max(F.size("vector"))).first()
    longest, width = longest or 0, width or 0
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).toPandas()
    chosen = far_apart(matrix(sample["vector"], width).astype(float), pivots) if len(sample) else np.zeros((0, width))
    pivot_squares = (chosen**2).sum(axis=1)

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = matrix(batch["vector"], width).astype(float)
            square, product = (own**2).sum(axis=1)[:, None], own @ chosen.T
            # What the added component of two vectors contributes to their distance.
            added = (np.sqrt(longest - square) - np.sqrt(longest - pivot_squares)) ** 2
            table = np.sqrt(np.maximum(square + pivot_squares - 2 * product + added, 0))
            yield batch.assign(distances=list(table))

    table = materialize(rows.mapInPandas(distances, "vec_id long, vector array<int>, distances array<double>"), "pivot-table")

    def search(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        queries, candidates = (matrix(side["vector"], width).astype(float) for side in (tile, block))
        ids, known = block["vec_id"].to_numpy(), np.array([*block["distances"]]).reshape(len(block), len(chosen))
        found = []
        for query_id, query in zip(tile["vec_id"], queries):
            # A query's added component is zero. Scores are whole numbers, so half a unit covers all rounding.
            whole = query @ query + longest
            to_pivots = np.sqrt(np.maximum(whole - 2 * chosen @ query, 0))
            bound = np.abs(known - to_pivots).max(axis=1, initial=0)
            most = (whole - bound**2) / 2 + 0.5
            most[ids == query_id] = -np.inf
            order = np.argsort(-most, kind="stable")
            best, least = np.zeros((0, 2)), -np.inf
            for at in range(0, len(order), STEP_ROWS):
                following = order[at : at + STEP_ROWS]
                following = following[(most[following] >= least) & (most[following] > -np.inf)]
                if not len(following):
                    break
                scored = np.column_stack((candidates[following] @ query, following))
                best = np.concatenate((best, scored[scored[:, 0] >= least]))
                # Rows are in the order of their ids.
                best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
                least = best[-1, 0] if len(best) == k else -np.inf
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best[:, 1].astype(int)], "score": best[:, 0].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = against_all(table.where(is_query), table, search, "query_id long, vec_id long, score long")
    return best_rows(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_by_inner_product(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


#: The same result in DuckDB, for comparison.
NEAREST_EMBEDDINGS_SQL = """
WITH known AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_sum(list_transform(list_zip(q.v, r.v), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM known q, known r WHERE q.vec_id % 100 = 0 AND r.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10
"""
