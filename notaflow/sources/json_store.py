"""JSON store exports and keyed maps to typed tables with field defaults.

A store export is an envelope ``{"seq": n, "items": [...]}`` or a bare array of
records. Keyed documents map branches to products to quantities
(``by_filial``), or states to their rates (``ufs``). ``parse_documents`` parses
each text once; the readers turn the parts into tables. Scalars are parsed as
text and cast one by one, so a value of another type costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.functions.text import trim_all

# Record schemas and defaults of the entity kinds a store holds.
ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "produtos": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("sku", T.StringType()),
        T.StructField("descricao", T.StringType()), T.StructField("ncm", T.StringType()),
        T.StructField("cest", T.StringType()), T.StructField("preco_venda", T.DecimalType(18, 2)),
        T.StructField("flag_importado", T.BooleanType()), T.StructField("ativo", T.BooleanType()),
    ]),
    "pessoas": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()), T.StructField("tipo", T.StringType()),
        T.StructField("documento", T.StringType()), T.StructField("uf", T.StringType()),
        T.StructField("ind_ie_dest", T.IntegerType()), T.StructField("ativo", T.BooleanType()),
    ]),
    "movimentos": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("product_id", T.LongType()),
        T.StructField("mov_type", T.StringType()), T.StructField("natureza", T.StringType()),
        T.StructField("op_nature", T.StringType()), T.StructField("qty", T.LongType()),
        T.StructField("created_at", T.StringType()),
    ]),
}

ENTITY_DEFAULTS: dict[str, dict[str, object]] = {
    "produtos": {"flag_importado": False, "ativo": True},
    "pessoas": {"tipo": "C", "ind_ie_dest": 9, "ativo": True},
    "movimentos": {},
}


RATE = "decimal(7,4)"


def parse_documents(docs: DataFrame, kind: str) -> DataFrame:
    """Parse ``docs`` (``arquivo``, ``texto``) into ``items`` (records of ``kind``), ``by_filial`` and ``ufs``.

    ``legivel`` is false where the text is no whole JSON document, such as a
    truncated one; nothing of it is taken over.
    """
    text = T.StringType()
    record = T.StructType([T.StructField(f.name, text) for f in ENTITY_SCHEMAS[kind].fields])
    rates = T.StructType([T.StructField("aliq_icms_interna", text), T.StructField("aliq_fcp", text)])
    document = T.StructType([
        T.StructField("items", T.ArrayType(record)),
        T.StructField("by_filial", T.MapType(text, T.MapType(text, text))),
        T.StructField("ufs", T.MapType(text, rates)),
        T.StructField("corrupt", text),
    ])
    bare = trim_all("texto").startswith("[")
    enveloped = F.when(bare, F.concat(F.lit('{"items":'), "texto", F.lit("}"))).otherwise(F.col("texto"))
    parsed = docs.select("arquivo", F.from_json(enveloped, document, {"columnNameOfCorruptRecord": "corrupt"}).alias("d"))
    whole = F.col("d").isNotNull() & F.col("d.corrupt").isNull()
    return parsed.select(
        "arquivo", whole.alias("legivel"), *[F.when(whole, F.col(f"d.{part}")).alias(part) for part in ("items", "by_filial", "ufs")]
    )


def read_entities(parsed: DataFrame, kind: str) -> DataFrame:
    """Records of store exports with defaults for missing fields; flags may be written as 0 and 1."""
    rows = parsed.select("arquivo", F.explode("items").alias("r"))
    defaults = ENTITY_DEFAULTS[kind]
    fields = {f.name: F.col(f"r.{f.name}").try_cast(f.dataType) for f in ENTITY_SCHEMAS[kind].fields}
    rows = rows.select("arquivo", *[
        (F.coalesce(value, F.lit(defaults[name])) if name in defaults else value).alias(name) for name, value in fields.items()
    ])
    if kind == "movimentos":
        rows = rows.withColumn("natureza", F.coalesce(F.col("natureza"), F.col("op_nature"))).drop("op_nature")
    return rows


def read_stock_maps(parsed: DataFrame) -> DataFrame:
    """Stock maps to one row per branch and product: ``filial_id``, ``produto_id``, ``qtd``."""
    branches = parsed.select("arquivo", F.explode("by_filial").alias("filial", "produtos"))
    return branches.select("arquivo", "filial", F.explode("produtos").alias("produto", "qtd")).select(
        "arquivo",
        F.col("filial").try_cast("bigint").alias("filial_id"),
        F.col("produto").try_cast("bigint").alias("produto_id"),
        F.col("qtd").try_cast("decimal(14,4)").alias("qtd"),
    )


def read_rate_maps(parsed: DataFrame) -> DataFrame:
    """Rate maps to one row per state; a missing rate is 0."""
    states = parsed.select("arquivo", F.explode("ufs").alias("uf", "r"))
    rates = [F.coalesce(F.col(f"r.{c}").try_cast(RATE), F.lit(0).cast(RATE)).alias(c) for c in ("aliq_icms_interna", "aliq_fcp")]
    return states.select("arquivo", F.upper(F.trim("uf")).alias("uf"), *rates)
