"""Data-quality checks: outliers, alerts, duplicates, scorecards, constraints, domains.

Counts are exact. Every check is a column expression or a ``groupBy`` with a
join back, so a key repeated on a third of the rows still aggregates
map-side; the only values brought to the driver are single thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.codes import STATES, state_or_null
from notaflow.functions.dates import parse_timestamp
from notaflow.functions.text import digits_only, is_blank, trim_all
from notaflow.operators.ordering import exact_percentiles
from notaflow.session import materialize


def upper_fence(df: DataFrame, col: str) -> float | None:
    """Q3 + 1.5 x IQR of the non-NULL values, quartiles by linear interpolation (exact)."""
    quartiles = exact_percentiles(df.select(col), [0.25, 0.75])
    if quartiles is None:
        return None
    q1, q3 = quartiles
    return q3 + 1.5 * (q3 - q1)


def price_outliers(sales: DataFrame) -> DataFrame:
    """Lines whose unit price is above the upper interquartile fence (upper side only)."""
    # Looking for the quartiles reads the prices several times.
    sales = materialize(sales.select("linha", "preco_unitario"), "precos")
    fence = upper_fence(sales, "preco_unitario")
    if fence is None:
        return sales.limit(0).select("linha", "preco_unitario", F.lit(None).cast("double").alias("limite"))
    return sales.filter(F.col("preco_unitario").cast("double") > F.lit(fence)).select(
        "linha", "preco_unitario", F.lit(fence).alias("limite")
    )


def _ean_key() -> Column:
    return trim_all("ean")


def repeated_eans(sales: DataFrame) -> DataFrame:
    """Trimmed EANs that appear on more than one line."""
    return sales.filter(F.col("ean").isNotNull()).groupBy(_ean_key().alias("__ean")).agg(
        F.count(F.lit(1)).alias("__n")
    ).filter(F.col("__n") > 1).select("__ean")


ALERT_INPUT = (
    "linha", "status", "ean", "preco_unitario", "void", "cfop", "cst_icms", "aliq_icms", "quantidade", "valor_total",
)


def alert_flags(sales: DataFrame) -> DataFrame:
    """Per line: the four alert flags (void status, EAN length, repeated EAN, price outlier).

    The lines are read three times (price quartiles, repeated EANs, flags),
    so the few columns the checks use are stored once first. The repeated
    EAN set is joined without a hint: adaptive execution broadcasts it when
    its measured size is small and shuffles otherwise.
    """
    sales = materialize(sales.select(*ALERT_INPUT))
    fence = upper_fence(sales, "preco_unitario")
    repeated = repeated_eans(sales).withColumn("__rep", F.lit(True))
    flagged = sales.join(repeated, _ean_key() == F.col("__ean"), "left")
    outlier = F.lit(False) if fence is None else F.coalesce(F.col("preco_unitario").cast("double") > F.lit(fence), F.lit(False))
    return flagged.select(
        "*",
        F.coalesce(F.upper(F.col("status")).rlike("CANCEL|DENEG"), F.lit(False)).alias("__f_status"),
        (F.col("ean").isNull() | (F.length(_ean_key()) != 13)).alias("__f_len"),
        F.coalesce(F.col("__rep"), F.lit(False)).alias("__f_dup"),
        outlier.alias("__f_out"),
    )


ALERTS = (
    ("__f_status", "STATUS_CANCEL_DENEG"),
    ("__f_len", "EAN_INVALIDO_LEN"),
    ("__f_dup", "EAN_DUPLICADO"),
    ("__f_out", "OUTLIER_PRECO_UNITARIO"),
)


def sales_alerts(sales: DataFrame) -> DataFrame:
    """One row per line and alert."""
    flags = alert_flags(sales)
    names = F.array_compact(F.array(*[F.when(F.col(f), F.lit(n)) for f, n in ALERTS]))
    return flags.select("linha", F.explode(names).alias("alerta"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Counts per alert type over all alert rows (before any display limit)."""
    return alerts.groupBy("alerta").agg(F.count(F.lit(1)).alias("linhas"))


def duplicate_lines(sales: DataFrame) -> DataFrame:
    """Every line whose (product, calendar day) repeats, NULL days equal to each other."""
    keyed = sales.select("linha", "produto", F.col("data").cast("date").alias("__dia"))
    counts = keyed.groupBy(F.col("produto").alias("__p"), F.col("__dia").alias("__d")).agg(
        F.count(F.lit(1)).alias("repeticoes")
    ).filter(F.col("repeticoes") >= 2)
    cond = (F.col("produto").eqNullSafe(F.col("__p"))) & (F.col("__dia").eqNullSafe(F.col("__d")))
    return keyed.join(counts, cond).select("linha", "repeticoes")


def duplicate_summary(duplicates: DataFrame) -> DataFrame:
    """Marked lines and distinct repeated keys (a key with n lines counts n lines, 1 key)."""
    return duplicates.agg(
        F.count(F.lit(1)).alias("linhas_marcadas"),
        F.round(F.sum(F.lit(1.0) / F.col("repeticoes"))).cast("bigint").alias("chaves_repetidas"),
    )


SALES_COLUMN_COUNT = 23


def quality_summary(sales: DataFrame) -> DataFrame:
    """One-row data-quality scorecard (a single aggregate over the flagged lines)."""
    f = alert_flags(sales)
    return f.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("__f_len")).alias("ean_tamanho"),
        F.count_if(F.col("__f_dup")).alias("ean_repetido"),
        F.count_if(F.col("__f_out")).alias("outliers"),
        F.count_if(F.col("void")).alias("void"),
        F.count_if(is_blank("cfop")).alias("sem_cfop"),
        F.count_if(is_blank("cst_icms")).alias("sem_cst"),
        F.count_if(F.col("aliq_icms").isNull() | (F.col("aliq_icms") == 0)).alias("icms_zero"),
        F.count_if(F.col("quantidade") < 0).alias("qtd_negativa"),
        F.count_if(F.col("valor_total") <= 0).alias("total_nao_positivo"),
    ).select(
        "linhas", F.lit(SALES_COLUMN_COUNT).alias("colunas"), "ean_tamanho", "ean_repetido", "outliers", "void",
        "sem_cfop", "sem_cst", "icms_zero", "qtd_negativa", "total_nao_positivo",
    )


def _violations(df: DataFrame, rule: str, key: Column) -> DataFrame:
    return df.select(F.lit(rule).alias("regra"), key.alias("chave"))


def invoice_constraints(headers: DataFrame, items: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Violations of key, not-null, foreign-key and SKU-uniqueness rules, one row per rule and key."""
    def grouped(df: DataFrame, rule: str, key: Column, min_rows: int = 1) -> DataFrame:
        return df.groupBy(key.alias("chave")).agg(F.count(F.lit(1)).alias("linhas")).filter(
            F.col("linhas") >= min_rows
        ).select(F.lit(rule).alias("regra"), "chave", "linhas")

    h_ids = headers.select(F.col("id").alias("nf_id")).distinct()
    p_ids = products.select(F.col("id").alias("produto_id")).distinct()
    d_ids = people.select(F.col("id").alias("destinatario_id")).distinct()
    parts = [
        grouped(headers, "pk_cabecalho", F.col("id").cast("string"), 2),
        grouped(items, "pk_itens", F.concat_ws("/", F.col("nf_id").cast("string"), F.col("item").cast("string")), 2),
        grouped(headers.filter(F.col("data_emissao").isNull()), "nn_data_emissao", F.col("id").cast("string")),
        grouped(headers.filter(F.col("destinatario_id").isNull()), "nn_destinatario", F.col("id").cast("string")),
        grouped(items.join(h_ids, "nf_id", "left_anti"), "fk_itens_nf", F.col("nf_id").cast("string")),
        grouped(
            items.filter(F.col("produto_id").isNotNull()).join(p_ids, "produto_id", "left_anti"),
            "fk_itens_produto", F.col("produto_id").cast("string"),
        ),
        grouped(
            headers.filter(F.col("destinatario_id").isNotNull()).join(d_ids, "destinatario_id", "left_anti"),
            "fk_destinatario", F.col("destinatario_id").cast("string"),
        ),
        grouped(products.filter(~is_blank("sku")), "uq_sku", F.upper(trim_all("sku")), 2),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_states(people: DataFrame) -> DataFrame:
    """Active people whose state is NULL or not exactly a valid code, with the correction."""
    active = people.filter(F.coalesce(F.col("ativo"), F.lit(False)))
    bad = active.filter(F.col("uf").isNull() | ~F.col("uf").isin(*STATES))
    fixed = state_or_null(F.col("uf"))
    return bad.select("id", F.col("uf").alias("uf_original"), fixed.alias("uf_corrigida"), fixed.isNotNull().alias("corrigido"))


def apply_state_corrections(people: DataFrame, audit: DataFrame) -> DataFrame:
    c = audit.filter("corrigido").select("id", F.col("uf_corrigida").alias("__uf"))
    return people.join(c, "id", "left").withColumn("uf", F.coalesce(F.col("__uf"), F.col("uf"))).drop("__uf")


def audit_counts(people: DataFrame, audit: DataFrame) -> DataFrame:
    """One row: active people whose state was checked (``verificados``), and those corrected (``corrigidos``)."""
    checked = people.where("ativo").select(F.lit(1).alias("v"), F.lit(0).alias("c"))
    fixed = audit.where("corrigido").select(F.lit(0), F.lit(1))
    return checked.union(fixed).agg(
        F.coalesce(F.sum("v"), F.lit(0)).alias("verificados"), F.coalesce(F.sum("c"), F.lit(0)).alias("corrigidos")
    )


def clean_person_domains(people: DataFrame) -> DataFrame:
    """Person type C/F/A (else C), IE indicator 1/2/9 (else 9), valid state, digits-only document."""
    tipo = F.upper(trim_all("tipo"))
    return people.select(
        "id",
        F.when(tipo.isin("C", "F", "A"), tipo).otherwise(F.lit("C")).alias("tipo"),
        F.when(F.col("ind_ie_dest").isin(1, 2, 9), F.col("ind_ie_dest")).otherwise(F.lit(9)).cast("int").alias("ind_ie_dest"),
        state_or_null("uf").alias("uf"),
        F.when(F.col("documento").isNotNull(), digits_only("documento")).alias("documento"),
    )


# Column names taken as the date column when present, in order of preference.
DATE_COLUMN_NAMES = (
    "data", "dt", "date", "emissao", "data_emissao", "data_venda", "data_movimento", "dia", "dh_emissao", "data_cadastro",
)


def detect_date_column(raw: DataFrame, threshold: float = 0.60) -> DataFrame:
    """Parse rate of every text column and the chosen date column (one scan).

    The first column with a known date name wins; otherwise the highest
    parse rate strictly above ``threshold``, ties to the earlier column.
    """
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for i, c in enumerate(cols):
        present = ~is_blank(c)
        aggs += [F.count_if(present).alias(f"n{i}"), F.count_if(present & parse_timestamp(c).isNotNull()).alias(f"p{i}")]
    wide = raw.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordem"), F.lit(c).alias("coluna"),
                 F.when(F.col(f"n{i}") > 0, F.col(f"p{i}") / F.col(f"n{i}")).otherwise(F.lit(0.0)).alias("taxa"))
        for i, c in enumerate(cols)
    ])).alias("r")).select("r.*")
    named = [i for i, c in enumerate(cols) if c in DATE_COLUMN_NAMES]
    # One row per column: ranking them in one window is cheap.
    if named:
        chosen = F.col("ordem") == F.lit(named[0])
    else:
        best = Window.orderBy(F.col("taxa").desc(), F.col("ordem").asc())
        chosen = (F.row_number().over(best) == 1) & (F.col("taxa") > threshold)
    return rows.select("coluna", "taxa", chosen.alias("escolhida"))
