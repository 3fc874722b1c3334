"""Tax reference tables: ICMS-ST rules, state rates and municipalities.

These are small dimension tables imported from spreadsheets. Their jobs clean
the text, apply defaults, pick the newest row per key and, for the rule table,
replicate base rules over every pair of states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.codes import STATES, normalize_code
from notaflow.functions.text import is_blank, trim_all

RULE_COLUMNS = (
    "id", "uf_origem", "uf_destino", "ncm", "cest", "cfop", "vig_ini", "vig_fim", "prioridade", "ativo",
    "mva", "red_bc_st", "aliq_icms_interna_dest", "aliq_fcp_dest",
)
SIGNATURE_COLUMNS = RULE_COLUMNS[1:]


def import_tax_rules(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed ICMS-ST rules: wildcards as NULL codes, defaults for missing fields.

    Rows lacking either state are dropped; nothing is deduplicated. Codes keep
    their digits and are padded to 8 (NCM), 7 (CEST) and 4 (CFOP) digits.
    A missing start date takes ``as_of``; missing MVA, reduction and priority
    take 0; a missing flag means active. Override rates stay NULL.
    """
    zero = F.lit(0).cast("decimal(7,4)")
    kept = raw.filter(~is_blank("uf_origem") & ~is_blank("uf_destino"))
    return kept.select(
        F.col("id").cast("bigint"),
        F.upper(trim_all("uf_origem")).alias("uf_origem"),
        F.upper(trim_all("uf_destino")).alias("uf_destino"),
        normalize_code("ncm", 8, blank_as_null=True).alias("ncm"),
        normalize_code("cest", 7, blank_as_null=True).alias("cest"),
        normalize_code("cfop", 4, blank_as_null=True).alias("cfop"),
        F.coalesce(F.col("vig_ini"), F.lit(as_of)).alias("vig_ini"),
        F.col("vig_fim"),
        F.coalesce(F.col("prioridade"), F.lit(0)).cast("int").alias("prioridade"),
        F.coalesce(F.col("ativo"), F.lit(True)).alias("ativo"),
        F.coalesce(F.col("mva").cast("decimal(7,4)"), zero).alias("mva"),
        F.coalesce(F.col("red_bc_st").cast("decimal(7,4)"), zero).alias("red_bc_st"),
        F.col("aliq_icms_interna_dest").cast("decimal(7,4)"),
        F.col("aliq_fcp_dest").cast("decimal(7,4)"),
    )


def state_rates(raw: DataFrame) -> DataFrame:
    """Complete state rate table: newest row per state, all 27 states present.

    States are trimmed and upper-cased; blank ones drop. A state without a row
    gets 0 and 0; codes outside the 27 are kept; NULL rates become 0.
    """
    spark = raw.sparkSession
    cleaned = raw.select(
        F.upper(trim_all("uf")).alias("uf"), "linha",
        F.col("aliq_icms_interna").cast("decimal(7,4)").alias("icms"),
        F.col("aliq_fcp").cast("decimal(7,4)").alias("fcp"),
    ).filter(F.col("uf") != "")
    newest = cleaned.groupBy("uf").agg(F.max_by(F.struct("icms", "fcp"), "linha").alias("r"))
    states = spark.createDataFrame([(uf,) for uf in STATES], "uf string")
    zero = F.lit(0).cast("decimal(7,4)")
    return newest.join(states, "uf", "full").select(
        "uf",
        F.coalesce(F.col("r.icms"), zero).alias("aliq_icms_interna"),
        F.coalesce(F.col("r.fcp"), zero).alias("aliq_fcp"),
    )


def import_municipalities(raw: DataFrame) -> DataFrame:
    """Municipality list: complete rows with a valid state, one per (uf, lower(name), code)."""
    cleaned = raw.select(
        F.upper(trim_all("uf")).alias("uf"), trim_all("nome").alias("nome"), trim_all("ibge").alias("ibge"),
    ).filter(F.col("uf").isin(*STATES) & (F.col("nome") != "") & F.col("ibge").rlike("^[0-9]{6,8}$"))
    return cleaned.groupBy("uf", F.lower("nome").alias("nome_chave"), "ibge").agg(F.min("nome").alias("nome"))


def _rule_signature(prefix: str = "") -> F.Column:
    """Text form of the 13 fields other than id; equal text means equal fields, NULLs included."""
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SIGNATURE_COLUMNS]))


def expand_tax_rules(rules: DataFrame, base_priority: int = 20) -> DataFrame:
    """Copy each active base rule to every ordered pair of distinct states.

    A copy is skipped when an existing rule, or an earlier copy in
    (base id, origin, destination) order, has the same 13 fields. New ids
    follow the highest existing id in that order. The pair list is a constant
    of 702 entries, so the output is exactly bases x 702 rows.
    """
    # Pair k of the 27 x 27 grid is (STATES[k // 27], STATES[k % 27]); with the
    # states in ascending order, k runs in (origin, destination) order.
    n = len(STATES)
    states = F.array(*[F.lit(u) for u in STATES])
    k = F.col("__i")
    bases = rules.filter(F.col("ativo") & (F.col("prioridade") == base_priority))
    copies = bases.select(
        F.col("id").alias("base_id"), *[c for c in SIGNATURE_COLUMNS], F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("__i")
    )
    copies = copies.withColumns({
        "uf_origem": F.element_at(states, (k / n).cast("int") + 1), "uf_destino": F.element_at(states, k % n + 1),
    }).filter(F.col("uf_origem") != F.col("uf_destino"))
    copies = copies.withColumn("__sig", _rule_signature())
    existing = rules.select(_rule_signature().alias("__sig")).distinct().withColumn("__exists", F.lit(True))
    # A copy is new when no rule has its fields and no earlier copy had them.
    first = F.row_number().over(Window.partitionBy("__sig").orderBy("base_id", "__i")) == 1
    flagged = copies.join(existing, "__sig", "left").withColumn("criado", F.col("__exists").isNull() & first)
    # New ids run in (base id, pair) order: the new copies of earlier bases,
    # then the new copies of this base up to this pair. One row per base rule
    # (a dimension bounded by the rule table) carries the offsets.
    per_base = flagged.groupBy("base_id").agg(F.sum(F.col("criado").cast("int")).alias("__nb"))
    earlier = Window.orderBy("base_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_base.select("base_id", F.coalesce(F.sum("__nb").over(earlier), F.lit(0)).alias("__off"))
    max_id = rules.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    within = F.sum(F.col("criado").cast("int")).over(
        Window.partitionBy("base_id").orderBy("__i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = flagged.join(offsets, "base_id").withColumn("__n", within + F.col("__off") + F.lit(max_id))
    return numbered.select(
        "base_id", "uf_origem", "uf_destino", "criado",
        F.when(F.col("criado"), F.col("__n").cast("bigint")).alias("novo_id"),
    )
