"""Stock movements under the tax reform: validation, CFOP, taxes, posting and reports.

Posting is order dependent: an exit larger than the balance is rejected and
changes every later balance of that product, while an adjustment resets the
balance. The posting plan therefore splits each product's ledger into
segments that start at an adjustment; segments are independent. Inside a
segment the balance is a running sum until the first point where it would go
negative - up to there windows give the exact answer. The running counts and
sums are cut by ranges of the posting order, so even a product holding a large
share of all movements is summed by many tasks. Only the rest of a segment
after its first shortfall is folded in order, streamed through
``mapInPandas`` one (product, segment) at a time with O(1) state, so nothing
is collected per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.functions.codes import STATES
from notaflow.functions.text import fold_key, is_blank, trim_all
from notaflow.operators.joins import bounded_broadcast
from notaflow.operators.ordering import range_bounds, range_index
from notaflow.session import materialize

ENTRADA, SAIDA, AJUSTE = "Entrada", "Saída", "Ajuste"

# Posting-order ranges: at most this many rows per range, and at most this many ranges.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096
VALUE_TYPE = "decimal(26,8)"

# Default reform rates (percent) when neither the row nor the product gives one.
DEFAULT_RATES = {"cbs": 9, "ibs": 18, "iss": 5}

# Movement natures and the CFOP suffix they take, for goods and for services.
GOODS_CFOP = {
    "Venda de mercadoria": "102",
    "Transferência": "152",
    "Devolução": "202",
    "Bonificação/Brinde": "910",
    "Ajuste/Inventário": "999",
}
SERVICE_CFOP = {"Prestação de serviço": "933", "Devolução": "202"}
OTHER_CFOP = "949"
DEFAULT_GOODS_NATURE = "Venda de mercadoria"
DEFAULT_SERVICE_NATURE = "Prestação de serviço"
SERVICE_KIND = "Serviço"


def fold_movement_type(c: Column) -> Column:
    """'Entrada', 'Saída' or 'Ajuste' from any case, accent or padding; else NULL."""
    k = fold_key(c)
    return F.when(k == "ENTRADA", F.lit(ENTRADA)).when(k == "SAIDA", F.lit(SAIDA)).when(k == "AJUSTE", F.lit(AJUSTE))


def distinct_movements(movements: DataFrame) -> DataFrame:
    """One row per id: rows equal in id are copies, so exact repeats are dropped (a hash aggregate).

    The long free-text ``notes`` are left out before the shuffle.
    """
    return movements.drop("notes").distinct()


def with_products(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Movements with their product's kind, rates and opening stock (NULL when unknown)."""
    p = products.select(
        F.col("id").alias("__pid"), F.col("tipo").alias("__kind"), F.col("ncm").alias("__ncm"), F.col("nbs").alias("__nbs"),
        F.col("cbs_rate").alias("__p_cbs"), F.col("ibs_rate").alias("__p_ibs"), F.col("iss_rate").alias("__p_iss"),
        F.col("estoque").alias("__estoque"),
    )
    return movements.join(p, movements["product_id"] == p["__pid"], "left").withColumn(
        "__known", F.col("__pid").isNotNull()
    ).drop("__pid")


def validation_errors(df: DataFrame) -> Column:
    """Ordered error list: produto, tipo, uf, cidade, quantidade."""
    kind = fold_movement_type(F.col("mov_type"))
    uf = F.upper(trim_all("dest_uf"))
    uf_blank = uf.isNull() | (uf == "")
    exit_ = F.coalesce(kind == SAIDA, F.lit(False))
    checks = [
        (~F.col("__known"), "produto"),
        (kind.isNull(), "tipo"),
        ((~uf_blank & ~uf.isin(*STATES)) | (uf_blank & exit_), "uf"),
        (exit_ & is_blank("dest_city"), "cidade"),
        (
            (kind.isin(ENTRADA, SAIDA) & (F.col("qty") <= 0)) | ((kind == AJUSTE) & (F.col("qty") < 0)),
            "quantidade",
        ),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]))


def validate(movements: DataFrame, products: DataFrame) -> DataFrame:
    enriched = with_products(distinct_movements(movements), products)
    errors = validation_errors(enriched)
    return enriched.select("id", errors.alias("erros"), (F.size(errors) == 0).alias("valido"))


def _is_service() -> Column:
    return F.coalesce(F.col("__kind") == SERVICE_KIND, F.lit(False))


def suggested_cfop(origin_uf: str = "SP") -> Column:
    """CFOP from destination state, product kind and nature (needs product columns)."""
    prefix = F.when(F.upper(trim_all("dest_uf")) == origin_uf, F.lit("5")).otherwise(F.lit("6"))
    nature = trim_all("natureza")
    nature = F.when(nature.isNull() | (nature == ""), F.when(_is_service(), F.lit(DEFAULT_SERVICE_NATURE)).otherwise(F.lit(DEFAULT_GOODS_NATURE))).otherwise(nature)

    def lookup(table: dict[str, str]) -> Column:
        expr = None
        for name, code in table.items():
            expr = F.when(nature == name, F.lit(code)) if expr is None else expr.when(nature == name, F.lit(code))
        return expr.otherwise(F.lit(OTHER_CFOP))

    suffix = F.when(_is_service(), lookup(SERVICE_CFOP)).otherwise(lookup(GOODS_CFOP))
    return F.concat(prefix, suffix)


def cfop_or_suggestion(origin_uf: str = "SP") -> tuple[Column, Column]:
    """(cfop, sugerido): the row's trimmed CFOP when present, else the suggestion."""
    blank = is_blank("cfop")
    return F.when(blank, suggested_cfop(origin_uf)).otherwise(trim_all("cfop")), blank


def _rate(row: str, product: str, default: int) -> Column:
    chosen = F.coalesce(
        F.col(row).cast("decimal(12,4)"),
        F.when(F.col(product) != 0, F.col(product).cast("decimal(12,4)")),
        F.lit(default).cast("decimal(12,4)"),
    )
    return F.least(F.greatest(chosen, F.lit(0).cast("decimal(12,4)")), F.lit(100).cast("decimal(12,4)"))


def reform_tax_columns() -> dict[str, Column]:
    """Base, CBS, IBS, ISS and total (unrounded). Goods pay CBS + IBS, services CBS + ISS."""
    base = (F.col("qty").cast("decimal(20,0)") * F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(18,2)"))).cast(VALUE_TYPE)
    pct = F.lit(0.01).cast("decimal(3,2)")
    zero = F.lit(0).cast(VALUE_TYPE)
    service = _is_service()
    cbs = (base * _rate("cbs_rate", "__p_cbs", DEFAULT_RATES["cbs"]) * pct).cast(VALUE_TYPE)
    ibs = F.when(service, zero).otherwise(base * _rate("ibs_rate", "__p_ibs", DEFAULT_RATES["ibs"]) * pct).cast(VALUE_TYPE)
    iss = F.when(service, base * _rate("iss_rate", "__p_iss", DEFAULT_RATES["iss"]) * pct).otherwise(zero).cast(VALUE_TYPE)
    total = (base + cbs + ibs + iss).cast(VALUE_TYPE)
    return {"base_value": base, "cbs_value": cbs, "ibs_value": ibs, "iss_value": iss, "total_value": total}


def reform_taxes(movements: DataFrame, products: DataFrame) -> DataFrame:
    enriched = with_products(distinct_movements(movements), products)
    return enriched.select("id", *[c.alias(n) for n, c in reform_tax_columns().items()])


def product_labels(movements: DataFrame, products: DataFrame) -> DataFrame:
    """'sku - description' and supplier per movement; unknown products get fixed labels."""
    p = products.select(F.col("id").alias("__pid"), "sku", F.col("descricao").alias("__desc"), F.col("fornecedor").alias("__forn"))
    joined = distinct_movements(movements).join(p, F.col("product_id") == F.col("__pid"), "left")
    label = F.when(F.col("__pid").isNull(), F.lit("(produto removido)")).otherwise(
        F.concat_ws(" - ", F.col("sku"), trim_all(F.col("__desc")))
    )
    return joined.select("id", label.alias("produto"), F.coalesce(F.col("__forn"), F.lit("")).alias("fornecedor"))


def resolve_city_codes(movements: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Fill municipality codes by state and case-insensitive name; accents count."""
    codes = municipalities.groupBy("uf", "nome_chave").agg(F.min("ibge").alias("__ibge"))
    codes = bounded_broadcast(codes.select(F.col("uf").alias("__uf"), F.col("nome_chave").alias("__nome"), "__ibge"))
    m = distinct_movements(movements).select(
        "id", "dest_city_ibge",
        F.upper(trim_all("dest_uf")).alias("__k_uf"), F.lower(trim_all("dest_city")).alias("__k_nome"),
    )
    joined = m.join(codes, (F.col("__k_uf") == F.col("__uf")) & (F.col("__k_nome") == F.col("__nome")), "left")
    found = F.col("__ibge").isNotNull()
    return joined.select("id", F.when(found, F.col("__ibge")).otherwise(F.col("dest_city_ibge")).alias("dest_city_ibge"), found.alias("resolvido"))


POSTING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("saldo", T.LongType()),
])


def _fold_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential posting of segment tails, rows sorted by (product, segment, seq).

    State is the current balance of the segment being read; it is carried
    across Arrow batches, so a segment may span many batches.
    """
    key = None
    balance = 0
    for pdf in batches:
        ids, statuses, balances = [], [], []
        for pid, seg, start, kind, qty, valid, rid in zip(
            pdf["product_id"], pdf["__seg"], pdf["__start"], pdf["__kind_m"], pdf["qty"], pdf["__valid"], pdf["id"]
        ):
            if (pid, seg) != key:
                key = (pid, seg)
                balance = int(start)
            status = "invalid"
            if valid:
                status = "accepted"
                if kind == ENTRADA:
                    balance += int(qty)
                elif kind == SAIDA:
                    if int(qty) > balance:
                        status = "rejected"
                    else:
                        balance -= int(qty)
                else:
                    balance = int(qty)
            ids.append(rid)
            statuses.append(status)
            balances.append(balance)
        yield pd.DataFrame({"id": ids, "status": statuses, "saldo": pd.array(balances, dtype="Int64")})


def _running_balances(ledger: DataFrame) -> DataFrame:
    """Balances as running sums in windows per product (every product ledger fits a task).

    Adds ``__seg`` (adjustments so far), ``__b`` (balance after the row if
    nothing is rejected), ``__neg`` (first seq of the segment where that
    balance goes negative) and ``__tail_start`` (the balance just before it).
    """
    by_product = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ledger.withColumn("__seg", F.sum("__reset").over(by_product))
    seg = Window.partitionBy("product_id", "__seg")
    seg_upto = seg.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("__seg") == 0, F.col("__estoque")).otherwise(
        F.min_by(F.when(F.col("__reset") == 1, F.col("qty")), F.when(F.col("__reset") == 1, F.col("seq"))).over(seg)
    )
    rows = rows.withColumn("__b", start + F.sum("__delta").over(seg_upto))
    negative = F.col("__b") < 0
    return rows.withColumns({
        "__neg": F.min(F.when(negative, F.col("seq"))).over(seg),
        "__tail_start": F.min_by(F.when(negative, F.col("__b") - F.col("__delta")), F.when(negative, F.col("seq"))).over(seg),
    })


def _running_balances_by_range(ledger: DataFrame, chunks: int) -> DataFrame:
    """The same columns as :func:`_running_balances`, with the posting order cut into ranges.

    Every running count and sum is a window inside one (product, range) plus
    the totals of the earlier ranges of that product, which come from a small
    per-range aggregate. A product holding a large share of all movements is
    therefore summed by as many tasks as there are ranges.
    """
    bounds = range_bounds(ledger, "seq", chunks)
    rows = ledger.withColumn("__c", range_index(F.col("seq").cast("double"), bounds))
    upto = Window.unboundedPreceding, Window.currentRow
    earlier = Window.unboundedPreceding, -1

    # Segment number: adjustments in earlier ranges plus those up to the row in its range.
    resets = rows.groupBy("product_id", "__c").agg(F.sum("__reset").alias("__cr"))
    resets = resets.select("product_id", "__c", F.coalesce(
        F.sum("__cr").over(Window.partitionBy("product_id").orderBy("__c").rowsBetween(*earlier)), F.lit(0)
    ).alias("__r0"))
    in_range = Window.partitionBy("product_id", "__c").orderBy("seq").rowsBetween(*upto)
    rows = rows.join(resets, ["product_id", "__c"]).withColumn("__seg", F.col("__r0") + F.sum("__reset").over(in_range))

    # Segment start (the product's stock for segment 0, else the adjusted
    # quantity) plus the segment's delta in earlier ranges, per (product,
    # segment, range): a small table.
    starts = rows.filter(F.col("__reset") == 1).select("product_id", "__seg", F.col("qty").alias("__set"))
    stock0 = rows.select("product_id", "__estoque").distinct()
    offsets = rows.groupBy("product_id", "__seg", "__c").agg(F.sum("__delta").alias("__cd"))
    offsets = offsets.select("product_id", "__seg", "__c", F.coalesce(
        F.sum("__cd").over(Window.partitionBy("product_id", "__seg").orderBy("__c").rowsBetween(*earlier)), F.lit(0)
    ).alias("__d0"))
    offsets = offsets.join(starts, ["product_id", "__seg"], "left").join(stock0, "product_id").select(
        "product_id", "__seg", "__c",
        (F.when(F.col("__seg") == 0, F.col("__estoque")).otherwise(F.col("__set")) + F.col("__d0")).alias("__base"),
    )
    seg_range = Window.partitionBy("product_id", "__seg", "__c").orderBy("seq").rowsBetween(*upto)
    rows = rows.drop("__estoque").join(offsets, ["product_id", "__seg", "__c"]).withColumn(
        "__b", F.col("__base") + F.sum("__delta").over(seg_range)
    )

    # First row of each segment where the balance would go negative, with the balance before it.
    shortfalls = rows.filter(F.col("__b") < 0).groupBy("product_id", "__seg").agg(
        F.min_by(F.struct(F.col("seq").alias("__neg"), (F.col("__b") - F.col("__delta")).alias("__tail_start")), "seq").alias("s")
    ).select("product_id", "__seg", "s.*")
    shortfalls = offsets.select("product_id", "__seg", "__c").join(shortfalls, ["product_id", "__seg"])
    return rows.join(shortfalls, ["product_id", "__seg", "__c"], "left")


def post_movements(movements: DataFrame, products: DataFrame, chunks: int | None = None) -> DataFrame:
    """Post movements per product in ``seq`` order: status, balance after, CFOP and taxes.

    Status is 'invalid' with a validation error, 'rejected' for an exit larger
    than the balance, otherwise 'accepted'. Balances start at the product's
    stock; an adjustment sets the balance. Taxes are kept for accepted rows.
    """
    enriched = with_products(distinct_movements(movements), products)
    kind = fold_movement_type(F.col("mov_type"))
    valid = F.size(validation_errors(enriched)) == 0
    base = enriched.withColumns({"__kind_m": kind, "__valid": valid})

    known = base.filter(F.col("__known"))
    reset = F.col("__valid") & (F.col("__kind_m") == AJUSTE)
    delta = (
        F.when(~F.col("__valid"), F.lit(0))
        .when(F.col("__kind_m") == ENTRADA, F.col("qty"))
        .when(F.col("__kind_m") == SAIDA, -F.col("qty"))
        .otherwise(F.lit(0))
    )
    ledger = known.select(
        "id", "product_id", "seq", "qty", "__kind_m", "__valid", "__estoque",
        reset.cast("int").alias("__reset"), delta.alias("__delta"),
    )
    if chunks is None and movements.count() <= ROWS_PER_RANGE:
        chunks = 1  # no product ledger can be larger than the whole input
    if chunks is None:
        # One small aggregate measures the skew: when even the largest product
        # ledger fits a task, windows per product are exact and cheapest;
        # otherwise the posting order is cut into ranges of bounded size.
        hottest, total = ledger.groupBy("product_id").count().agg(F.max("count"), F.sum("count")).collect()[0]
        chunks = 1 if (hottest or 0) <= ROWS_PER_RANGE else min(MAX_RANGES, math.ceil(total / ROWS_PER_RANGE))
    naive = _running_balances(ledger) if chunks <= 1 else _running_balances_by_range(materialize(ledger), chunks)
    exact = naive.filter(F.col("__neg").isNull() | (F.col("seq") < F.col("__neg")))
    tails = naive.filter(F.col("__neg").isNotNull() & (F.col("seq") >= F.col("__neg")))

    exact_out = exact.select(
        "id", F.when(F.col("__valid"), F.lit("accepted")).otherwise(F.lit("invalid")).alias("status"),
        F.col("__b").cast("bigint").alias("saldo"),
    )
    # A tail starts from the exact balance just before its first negative row
    # and is folded in seq order: the one part that is sequential by nature.
    tail_rows = tails.select(
        "id", "product_id", "__seg", "seq", F.col("__tail_start").alias("__start"), "__kind_m", "qty", "__valid"
    )
    # An explicit partition count keeps adaptive execution from merging the
    # (sequential) folds of many segments into one task.
    cores = movements.sparkSession.sparkContext.defaultParallelism
    tail_out = (
        tail_rows.repartition(cores, "product_id", "__seg")
        .sortWithinPartitions("product_id", "__seg", "seq")
        .mapInPandas(_fold_segments, POSTING_SCHEMA)
    )
    unknown_out = base.filter(~F.col("__known")).select(
        "id", F.lit("invalid").alias("status"), F.lit(None).cast("bigint").alias("saldo")
    )
    outcomes = exact_out.unionByName(tail_out).unionByName(unknown_out)

    cfop, _ = cfop_or_suggestion()
    taxes = reform_tax_columns()
    detail = base.select("id", "seq", "product_id", cfop.alias("cfop"), *[c.alias(n) for n, c in taxes.items()])
    out = detail.join(outcomes, "id")
    accepted = F.col("status") == "accepted"
    return out.select(
        "id", "seq", "product_id", "status", "saldo", "cfop",
        *[F.when(accepted, F.col(n)).alias(n) for n in taxes],
    )


def final_stock(posted: DataFrame, products: DataFrame) -> DataFrame:
    """Balance per product after posting: the last posted balance, else the opening stock."""
    last = posted.filter(F.col("saldo").isNotNull()).groupBy("product_id").agg(F.max_by("saldo", "seq").alias("__last"))
    return products.select("id", "estoque").join(last, F.col("id") == F.col("product_id"), "left").select(
        "id", F.coalesce(F.col("__last"), F.col("estoque")).alias("estoque")
    )


FISCAL_DIMENSIONS = ("uf", "uf_cidade", "natureza", "finalidade", "cfop", "tipo", "ncm", "nbs", "total")


def fiscal_dimension_report(posted: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted exits summed by each fiscal dimension, plus a grand total.

    One pass: every row is emitted once per dimension (an ``explode`` of nine
    keys), then a single ``groupBy(dimensao, chave)`` with map-side partial
    sums. Goods have no NBS row and services no NCM row.
    """
    exits = posted.filter((F.col("status") == "accepted"))
    src = with_products(distinct_movements(movements), products).select(
        "id", "mov_type", "qty", "dest_uf", "dest_city", "natureza", "finalidade", "__kind", "__ncm", "__nbs"
    )
    rows = exits.join(src, "id").filter(fold_movement_type(F.col("mov_type")) == SAIDA)

    def key(c: Column, empty: str) -> Column:
        t = trim_all(c)
        return F.when(t.isNull() | (t == ""), F.lit(empty)).otherwise(t)

    uf = key(F.col("dest_uf"), "(sem UF)")
    kind = F.coalesce(F.col("__kind"), F.lit("Desconhecido"))
    goods = F.col("__kind").isNotNull() & (F.col("__kind") != SERVICE_KIND)
    services = F.col("__kind") == SERVICE_KIND
    keys = F.array(*[
        F.struct(F.lit(d).alias("dimensao"), k.alias("chave")) for d, k in (
            ("uf", uf),
            ("uf_cidade", F.concat(uf, F.lit(" - "), key(F.col("dest_city"), "(sem cidade)"))),
            ("natureza", key(F.col("natureza"), "(sem natureza)")),
            ("finalidade", key(F.col("finalidade"), "(sem finalidade)")),
            ("cfop", key(F.col("cfop"), "(sem CFOP)")),
            ("tipo", kind),
            ("ncm", F.when(goods, key(F.col("__ncm"), "(sem NCM)"))),
            ("nbs", F.when(services, key(F.col("__nbs"), "(sem NBS)"))),
            ("total", F.lit("TOTAL")),
        )
    ])
    exploded = rows.select(
        F.explode(keys).alias("k"), "qty", "base_value", "cbs_value", "ibs_value", "iss_value", "total_value"
    ).filter(F.col("k.chave").isNotNull())
    sums = ["base_value", "cbs_value", "ibs_value", "iss_value", "total_value"]
    return exploded.groupBy(F.col("k.dimensao").alias("dimensao"), F.col("k.chave").alias("chave")).agg(
        F.count(F.lit(1)).alias("movimentos"),
        F.sum("qty").cast("bigint").alias("qty"),
        *[F.sum(c).cast("decimal(38,8)").alias(c) for c in sums],
    )


def top_fiscal_keys(report: DataFrame, n: int = 15) -> DataFrame:
    """Largest keys of each dimension by base value (the report is already aggregated)."""
    w = Window.partitionBy("dimensao").orderBy(F.col("base_value").desc(), F.col("chave").asc())
    ranked = report.filter(F.col("dimensao") != "total").withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("posicao") <= n).select("dimensao", "posicao", "chave", "base_value")
