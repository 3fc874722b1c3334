"""Multi-table JSON exports of the ERP, restored to typed tables.

An export is one object with a list for each table. Records are read as
VARIANT values, so fields may be missing, come under an older name or hold a
value of another type without costing the record. What a record has besides
the known fields is reported, with its types, and not lost unnoticed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.session import materialize


@dataclass(frozen=True)
class Field:
    """A column of a restored table: its type, older names of it, and what a missing value becomes."""

    type: str
    older_names: tuple[str, ...] = ()
    default: object = None


ERP_TABLES: dict[str, dict[str, Field]] = {
    "suppliers": {"id": Field("string"), "nome": Field("string", default=""), "ativo": Field("boolean", default=True)},
    "products": {
        "id": Field("string"), "descricao": Field("string", default=""), "ativo": Field("boolean", default=True),
        "estoque": Field("bigint"), "preco_venda": Field("decimal(18,2)", default=0),
    },
    "movements": {
        "id": Field("string"), "natureza": Field("string", ("op_nature",)), "finalidade": Field("string", default="Normal"),
        "qty": Field("bigint"), "unit_price": Field("decimal(18,2)", default=0), "created_at": Field("timestamp_ntz"),
    },
}


def _value(name: str, type_: str) -> Column:
    """A field of the record as ``type_``; NULL where it is missing or can't be one."""
    text = F.try_variant_get("r", f"$.{name}", "string")
    return text if type_ == "string" else F.trim(text).try_cast(type_)


def read_records(exports: DataFrame, tables: dict[str, dict[str, Field]] = ERP_TABLES) -> DataFrame:
    """``tabela`` and ``r`` (VARIANT), a row for each record of the exports (``texto``), stored once.

    A text that is no whole JSON document has no records.
    """
    document = exports.select(F.try_parse_json("texto").alias("d"))
    lists = F.array(*[
        F.struct(F.lit(name).alias("tabela"), F.try_variant_get("d", f"$.{name}", "array<variant>").alias("registros")) for name in tables
    ])
    found = document.select(F.explode(lists).alias("t")).select("t.tabela", F.explode("t.registros").alias("r"))
    return materialize(found, "registros")


def restore_table(records: DataFrame, table: str, fields: dict[str, Field] | None = None) -> DataFrame:
    """The records of one table with its own columns, defaults filled in."""
    columns = []
    for name, field in (fields or ERP_TABLES[table]).items():
        values = [_value(n, field.type) for n in (name, *field.older_names)]
        default = [] if field.default is None else [F.lit(field.default).cast(field.type)]
        columns.append(F.coalesce(*values, *default).alias(name))
    return records.where(F.col("tabela") == table).select(*columns)


def unknown_fields(records: DataFrame, tables: dict[str, dict[str, Field]] = ERP_TABLES) -> DataFrame:
    """Fields that no column takes: ``tabela``, ``campo``, ``tipo`` and the number of ``registros`` with it."""
    known = F.array(*[
        F.lit(f"{table}.{n}") for table, fields in tables.items() for name, field in fields.items() for n in (name, *field.older_names)
    ])
    fields = records.select("tabela", F.explode(F.try_variant_get("r", "$", "map<string,variant>")).alias("campo", "valor"))
    other = fields.where(~F.array_contains(known, F.concat_ws(".", "tabela", "campo")))
    return other.groupBy("tabela", "campo", F.schema_of_variant("valor").alias("tipo")).agg(F.count(F.lit(1)).alias("registros"))


def restored_records(tables: dict[str, DataFrame]) -> DataFrame:
    """All restored ERP tables in common columns, for comparison with what was exported."""
    none = F.lit(None)
    suppliers = tables["suppliers"].select(F.lit("suppliers").alias("tabela"), "id", "nome", "ativo")
    products = tables["products"].select(
        F.lit("products").alias("tabela"), "id", F.col("descricao").alias("nome"), "ativo",
        F.col("estoque").alias("quantidade"), F.col("preco_venda").alias("preco"),
    )
    movements = tables["movements"].select(
        F.lit("movements").alias("tabela"), "id", none.cast("string").alias("nome"), none.cast("boolean").alias("ativo"),
        F.col("qty").alias("quantidade"), F.col("unit_price").alias("preco"), "natureza", "finalidade", F.col("created_at").alias("criado_em"),
    )
    every = movements.unionByName(products, allowMissingColumns=True).unionByName(suppliers, allowMissingColumns=True)
    return every.select("tabela", "id", "nome", "ativo", "quantidade", "preco", "natureza", "finalidade", "criado_em")
