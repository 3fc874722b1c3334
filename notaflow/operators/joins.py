"""Join helpers: size-checked broadcasts and first-match lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task; larger ones join by shuffle.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, measured: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts the rows of ``measured`` (default ``df`` itself; pass the
    source table when ``df`` packs many rows into arrays), stopping at the
    limit. Above the limit the DataFrame is returned unchanged, and the
    planner (with adaptive execution) picks a shuffle join, splitting skewed
    partitions at run time.
    """
    probe = df if measured is None else measured
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def first_by_key(dim: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col`` (deterministic dedup)."""
    picked = dim.groupBy(key).agg(F.min_by(F.struct(*columns), order_col).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in columns])
