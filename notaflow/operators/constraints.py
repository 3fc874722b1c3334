"""Rules of a relational schema as data, checked before tables are loaded.

A rule table has a row for each rule: ``tabela``, ``coluna``, ``fonte`` (the
column of the source table that fills it), ``problema`` and ``limite``:

=============== ==================================================== =====================
problema        broken by                                            limite
=============== ==================================================== =====================
nulo            NULL
longo           more characters than the limit                       the most characters
faixa           a whole number that doesn't fit the limit's bits     16, 32 or 64
repetido        a value that several rows have (NULL never repeats)
sem_referencia  a value that the referenced column lacks             ``tabela.fonte``
=============== ==================================================== =====================

Values are taken as they stand. All rules on single values of a table are
checked in one scan; the others take one aggregation or anti join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

RULE_SCHEMA = "tabela string, coluna string, fonte string, problema string, limite string"


def _broken(rule: Row) -> Column:
    """Whether a single value breaks the rule."""
    value = F.col(rule.fonte)
    if rule.problema == "nulo":
        return value.isNull()
    if rule.problema == "longo":
        return F.char_length(value.cast("string")) > int(rule.limite)
    if rule.problema == "faixa":
        bound = 1 << (int(rule.limite) - 1)
        return ~value.cast("decimal(38,0)").between(-bound, bound - 1)
    raise ValueError(f"unknown rule: {rule.problema}")


def violations(tables: dict[str, DataFrame], rules: DataFrame, key: str = "id") -> DataFrame:
    """Every value that breaks a rule: ``tabela``, ``coluna``, ``key`` of its row and ``problema``.

    ``tables`` has the source rows of each table that ``rules`` name.
    """
    found = []
    by_table: dict[str, list[Row]] = {}
    # A schema's rules: as many as it has columns and constraints.
    for rule in rules.collect():
        by_table.setdefault(rule.tabela, []).append(rule)
    for name, own in by_table.items():
        rows = tables[name]

        def as_found(df: DataFrame, rule: Row, name: str = name) -> DataFrame:
            return df.select(F.lit(name).alias("tabela"), F.lit(rule.coluna).alias("coluna"), key, F.lit(rule.problema).alias("problema"))

        single = [r for r in own if r.problema not in ("repetido", "sem_referencia")]
        if single:
            broken = [F.when(_broken(r), F.struct(F.lit(r.coluna).alias("coluna"), F.lit(r.problema).alias("problema"))) for r in single]
            hits = rows.select(key, F.explode(F.array_compact(F.array(*broken))).alias("r"))
            found.append(hits.select(F.lit(name).alias("tabela"), "r.coluna", key, "r.problema"))
        for rule in own:
            if rule.problema == "repetido":
                repeated = rows.groupBy(F.col(rule.fonte).alias("__valor")).count().where("count > 1")
                found.append(as_found(rows.join(repeated, F.col(rule.fonte) == F.col("__valor"), "left_semi"), rule))
            elif rule.problema == "sem_referencia":
                table, column = rule.limite.split(".")
                known = tables[table].select(F.col(column).alias("__valor"))
                pointing = rows.where(F.col(rule.fonte).isNotNull())
                found.append(as_found(pointing.join(known, F.col(rule.fonte) == F.col("__valor"), "left_anti"), rule))
    return reduce(DataFrame.unionByName, found)
