"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row to one task.
For bounded inputs (days, months, a few dozen channels) that is fine and the
operators use it directly. For inputs that grow with the data (products,
sale lines) the helpers here split the sort key into value ranges, rank and
accumulate inside each range in parallel, and add the preceding ranges'
counts and sums, which come from a tiny per-range aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_COUNT = 64
#: Ids that are ranked together where many rows share a value.
IDS_PER_RANGE = 100_000
#: Parts that a range of values is cut into while an order statistic is looked for.
PARTS = 1024


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Approximate quantile cut points of ``key`` (a bounded list sent to the driver)."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.stat.approxQuantile(key, probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def range_index(key: Column, bounds: list[float]) -> Column:
    """Index of the value range holding ``key``: the number of cut points below it."""
    if not bounds:
        return F.lit(0)
    cuts = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(cuts, lambda b: b < key))


def ranked_running_total(
    df: DataFrame,
    sort_key: str,
    descending: bool,
    tie_breakers: list[Column],
    value: str | None = None,
    ranges: int = RANGE_COUNT,
    rank_name: str = "posicao",
    running_name: str = "acumulado_valor",
    total_name: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number and, optionally, the running sum of ``value``.

    Rows are ordered by ``sort_key`` (ascending or descending), then by the
    tie breakers. Equal sort keys always fall into the same range, so ties are
    broken exactly as in a single global sort. With ``total_name`` every row
    also gets the grand total of ``value``.
    """
    sign = -1.0 if descending else 1.0
    with_key = df.withColumn("__k", F.col(sort_key).cast("double") * F.lit(sign))
    bounds = range_bounds(with_key, "__k", ranges)
    ranged = with_key.withColumn("__range_idx", range_index(F.col("__k"), bounds))

    aggs = [F.count(F.lit(1)).alias("__n")]
    if value is not None:
        aggs.append(F.sum(value).alias("__s"))
    per_range = ranged.groupBy("__range_idx").agg(*aggs)
    before = Window.orderBy("__range_idx").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "__range_idx",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n0"),
        *([F.sum("__s").over(before).alias("__s0")] if value is not None else []),
        *([F.sum("__s").over(Window.partitionBy()).alias(total_name)] if value is not None and total_name else []),
    )
    # One row per value range, at most ``ranges`` rows: safe to broadcast.
    joined = ranged.join(F.broadcast(offsets), "__range_idx")

    order = [F.col(sort_key).desc() if descending else F.col(sort_key).asc()] + tie_breakers
    inside = Window.partitionBy("__range_idx").orderBy(*order)
    out = joined.withColumn(rank_name, F.row_number().over(inside) + F.col("__n0"))
    if value is not None:
        running = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(running_name, F.coalesce(F.col("__s0"), F.lit(0)) + running)
    return out.drop("__k", "__range_idx", "__n0", "__s0")


def ranked_by_value_and_id(df: DataFrame, value: str, descending: bool, within: list[str] | None = None) -> DataFrame:
    """Add ``posicao`` (from 1) by ``value`` and then ``id``, within each group of ``within``.

    For values that many rows share: rows are counted per value and range of
    ids and numbered inside these, so not even equal values are ranked in one task.
    """
    within = within or []
    ranged = df.withColumn("__faixa", F.floor(F.col("id") / IDS_PER_RANGE))
    group = [*within, value, "__faixa"]
    order = F.desc(value) if descending else F.asc(value)
    earlier = Window.partitionBy(*within).orderBy(order, "__faixa").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__antes"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("id"))
    return ranged.join(before, group).withColumn("posicao", F.col("__antes") + place).drop("__faixa", "__antes")


def order_statistics(values: DataFrame, ranks: list[int]) -> dict[int, float]:
    """The values at some 0-based ranks of the one numeric column of ``values``, which holds no NULL.

    Counts values per part of their range, goes on in the parts that hold the
    ranks, and ends where a part has a single value. Each pass brings at most
    ``PARTS`` rows for each rank to the driver, however many values there are.
    """
    v = F.col(values.columns[0]).cast("double")
    least, most = values.agg(F.min(v), F.max(v)).first()
    # Range of values: the number of smaller values, and the ranks looked for in it.
    open_ranges, found = {(least, most): (0, sorted(set(ranks)))}, {}
    while open_ranges:
        found |= {rank: low for (low, high), (_, inside) in open_ranges.items() if low == high for rank in inside}
        wide = [(low, high, *rest) for (low, high), rest in open_ranges.items() if low < high]
        if not wide:
            break
        part = F.lit(None)
        for number, (low, high, _, _) in enumerate(wide):
            place = F.floor((v - low) / (high - low) * (PARTS - 1))
            part = F.when(v.between(low, high), F.struct(F.lit(number).alias("range"), place.alias("place"))).otherwise(part)
        counted = values.select(v.alias("v"), part.alias("part")).where("part IS NOT NULL").groupBy("part")
        parts = sorted(counted.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).collect())
        open_ranges = {}
        for number, (_, _, before, inside) in enumerate(wide):
            for (owner, _), count, low, high in parts:
                if owner == number:
                    if here := [rank for rank in inside if before <= rank < before + count]:
                        open_ranges[low, high] = (before, here)
                    before += count
    return found


def exact_percentiles(values: DataFrame, shares: list[float]) -> list[float] | None:
    """Percentiles of the one column of ``values`` by linear interpolation, NULL left out; None without values."""
    known = values.dropna()
    last = known.count() - 1
    if last < 0:
        return None
    places = [share * last for share in shares]
    found = order_statistics(known, [rank for place in places for rank in (math.floor(place), math.ceil(place))])

    def between(place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        return found[low] if found[low] == found[high] else (high - place) * found[low] + (place - low) * found[high]

    return [between(place) for place in places]


def top_rows(df: DataFrame, order: list[Column], n: int, rank_name: str = "posicao") -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based position (a top-k report)."""
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so a window over them is cheap.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
