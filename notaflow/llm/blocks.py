"""A set of query vectors against all vectors, dealt into blocks that fit a task.

Queries are dealt into tiles and all rows into blocks; every tile meets every
block once, in some task. Neither side is ever whole in one place, and what is
sent around is rows, never pairs of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a tile and, at most, of a block, on average.
TILE_ROWS = 1024
BLOCK_ROWS = 65536
#: A block is not cut smaller than this to keep more tasks busy.
LEAST_BLOCK_ROWS = 4096
#: Scaled components beyond this count as this, so that inner products are exact in 64-bit whole and floating numbers.
LARGEST = 1 << 20


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` with ``vector`` as whole numbers: every component times ``scale``, rounded down.

    Rows without ``vec_id`` or vector, or with a null or non-finite component,
    are left out. Of rows that repeat a ``vec_id``, the least one stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    known = rows.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
    others = [c for c in rows.columns if c not in ("vec_id", vector)]
    once = known.groupBy("vec_id").agg(F.min(F.struct(*others, scaled.alias("vector"))).alias("r"))
    return once.select("vec_id", "r.*")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of 64-bit whole numbers, shorter ones filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.concatenate([np.zeros(0, np.int64), *vectors]).astype(np.int64).reshape(-1, width)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def against_all(
    queries: DataFrame, rows: DataFrame, work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Call ``work`` for every tile of ``queries`` and every block of ``rows``, each sorted by ``vec_id``."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_queries, n_rows = queries.count(), rows.count()
    tiles = -(-n_queries // TILE_ROWS) or 1
    blocks = max(-(-n_rows // BLOCK_ROWS), min(-(-cores // tiles), -(-n_rows // LEAST_BLOCK_ROWS))) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place: Column = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumns({f"__{own}": place}).withColumn(f"__{other}", met).repartition(2 * tiles * blocks, "__tile", "__block")

    def met(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        sides = (side.sort_values("vec_id", ignore_index=True) for side in (tile, block))
        return work(*sides)

    left = dealt(queries, "tile", tiles, "block", blocks).groupBy("__tile", "__block")
    right = dealt(rows, "block", blocks, "tile", tiles).groupBy("__tile", "__block")
    return left.cogroup(right).applyInPandas(met, schema)


def best_rows(found: DataFrame, group: list[str], score: str, row_id: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest ``score`` (ties: smallest ``row_id``), with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
