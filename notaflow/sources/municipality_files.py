"""Municipality lists without headers, whatever their separator and column order.

A row's cells show what they are: two letters are a state, six to eight digits
a municipality code, and what else there is, is the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.text import trim_all
from notaflow.session import materialize
from notaflow.sources.delimited import lines_of_files, quoted_cells

SEPARATORS = (";", ",")


def _roles(cells: Column) -> Column:
    """``uf``, ``ibge`` and ``nome`` of a row; NULL where no cell fits."""
    placed = F.transform(cells, lambda cell, place: F.struct(place.alias("place"), trim_all(cell).alias("text")))
    state = F.get(F.filter(placed, lambda c: c.text.rlike("^[A-Za-z]{2}$")), F.lit(0))
    code = F.get(F.filter(placed, lambda c: c.text.rlike("^[0-9]{6,8}$")), F.lit(0))
    taken = F.array(F.coalesce(state.place, F.lit(-1)), F.coalesce(code.place, F.lit(-1)))
    name = F.get(F.filter(placed, lambda c: (c.text != "") & ~F.array_contains(taken, c.place)), F.lit(0))
    return F.struct(state.text.alias("uf"), code.text.alias("ibge"), name.text.alias("nome"))


def read_municipality_files(spark: SparkSession, path: str) -> DataFrame:
    """``uf``, ``nome`` and ``ibge`` as text, a row for each line of the files under ``path``.

    A file's separator is the one that gives the most rows with all three.
    """
    lines = lines_of_files(spark, path).select("file", *[quoted_cells("value", s).alias(f"c{i}") for i, s in enumerate(SEPARATORS)])
    lines = materialize(lines.select("file", *[_roles(F.col(f"c{i}")).alias(f"s{i}") for i in range(len(SEPARATORS))]), "linhas")

    def complete(place: int) -> Column:
        return F.count_if(F.col(f"s{place}.uf").isNotNull() & F.col(f"s{place}.ibge").isNotNull() & F.col(f"s{place}.nome").isNotNull())

    best = lines.groupBy("file").agg((complete(0) >= complete(1)).alias("first"))
    return lines.join(best, "file").select(F.when(F.col("first"), F.col("s0")).otherwise(F.col("s1")).alias("r")).select("r.uf", "r.nome", "r.ibge")
