"""Connected components of a graph held in Spark, however large the components are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (comparable ids, any order,
    repeats and self links allowed; rows with a null end are ignored). The
    result has one row per node that is not the smallest of its component:
    ``node`` and ``component``.

    Alternates two steps until only stars remain: every node's larger
    neighbours are moved to its smallest neighbour, then its smaller ones.
    A hub's links are spread by the joins; no node's links meet in one task.
    The joins merge: stored links are compressed, and broadcast they could fill
    the driver.
    """
    oriented = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = materialize(oriented.where("a <> b").distinct(), "links")
    while not _are_stars(stars):
        stars = materialize(_to_smaller(_to_larger(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(smallest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links from larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return roles.where("down > 1 or (down > 0 and up > 0)").isEmpty()
