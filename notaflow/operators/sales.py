"""Sales analytics over the cleaned sales table.

Every function takes the accepted rows of the sales export (see
``notaflow.sources.sales_export.clean_sales``) and returns a small result
table. Aggregations are single ``groupBy`` passes, so Spark combines partial
sums map-side before the shuffle and a hot key costs no more than any other.
Windows without a partition key run only over bounded results (days, months,
channels); anything that grows with the data goes through
``notaflow.operators.ordering``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.codes import STATE_CENTRES, STATES
from notaflow.functions.dates import month_start, week_start
from notaflow.functions.formatting import brl, integer_text, percent_text
from notaflow.functions.numbers import r2, safe_ratio
from notaflow.functions.text import contains_literal, is_blank, record_array
from notaflow.operators.ordering import ranked_running_total, top_rows
from notaflow.session import materialize

SUM20 = "decimal(20,2)"


def _value() -> Column:
    return F.coalesce(F.col("valor_total"), F.lit(0).cast("decimal(18,2)"))


def _net_value() -> Column:
    return F.when(~F.col("void"), _value()).otherwise(F.lit(0).cast("decimal(18,2)"))


def _line_cost() -> Column:
    """quantidade x custo_unitario with NULL as 0 (exact, 6 decimals)."""
    q = F.coalesce(F.col("quantidade"), F.lit(0).cast("decimal(14,4)"))
    c = F.coalesce(F.col("custo_unitario"), F.lit(0).cast("decimal(18,2)"))
    return q * c


def _kpi_aggregates() -> list[Column]:
    return [
        F.sum(_value()).cast("decimal(18,2)").alias("receita_bruta"),
        F.sum(_net_value()).cast("decimal(18,2)").alias("receita_liquida"),
        F.count_distinct("pedido").alias("vendas"),
        F.count(F.lit(1)).alias("itens"),
        F.round(F.sum(_line_cost()), 2).cast("decimal(20,2)").alias("custo"),
    ]


def _kpi_ratios(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("receita_bruta", "receita_liquida", "vendas", "itens", "custo")],
        "receita_bruta",
        "receita_liquida",
        (F.col("receita_bruta") - F.col("receita_liquida")).cast("decimal(18,2)").alias("impacto"),
        "vendas",
        "itens",
        F.try_divide(F.col("receita_bruta").cast("double"), F.col("vendas").cast("double")).alias("ticket"),
        "custo",
        safe_ratio(F.col("receita_bruta") - F.col("custo"), F.col("receita_bruta")).alias("margem"),
    )


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Executive KPIs per calendar month (dated rows only).

    Gross revenue counts every row; net revenue leaves out void rows; impact is
    the difference. Sales are distinct orders, items are rows, ticket is gross
    per sale and margin is (gross - cost) / gross, 0 when gross <= 0.
    """
    dated = sales.filter(F.col("data").isNotNull()).withColumn("mes", month_start(F.col("data")))
    return _kpi_ratios(dated.groupBy("mes").agg(*_kpi_aggregates()))


def overall_kpis(sales: DataFrame, dated_only: bool) -> DataFrame:
    """The monthly KPI measures over all rows at once (one row)."""
    rows = sales.filter(F.col("data").isNotNull()) if dated_only else sales
    return _kpi_ratios(rows.agg(*_kpi_aggregates()))


def line_margin(sales: DataFrame) -> DataFrame:
    """Cost, profit and margin of every line; a NULL input makes its results NULL."""
    custo = r2(F.col("quantidade") * F.col("custo_unitario"))
    lucro = (F.col("valor_total") - custo).cast("decimal(18,2)")
    margem = (
        F.when(F.col("valor_total").isNull() | lucro.isNull(), F.lit(None).cast("double"))
        .when(F.col("valor_total") <= 0, F.lit(0.0))
        .otherwise(F.try_divide(lucro.cast("double"), F.col("valor_total").cast("double")))
    )
    return sales.select("linha", custo.alias("custo_total"), lucro.alias("lucro"), margem.alias("margem"))


def filter_selection(
    sales: DataFrame,
    choices: dict[str, list[str]] | None = None,
    ranges: dict[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Lines that pass every filter: values to choose from per column, and ranges with both ends included.

    No choice, or ``Todos`` among them, is no filter. A range on ``data`` is in
    whole days. NULL passes no filter.
    """
    for column, values in (choices or {}).items():
        if values and "Todos" not in values:
            sales = sales.filter(F.col(column).isin(values))
    for column, (low, high) in (ranges or {}).items():
        value = F.col(column).cast("date") if column == "data" else F.col(column)
        sales = sales.filter(value.between(low, high))
    return sales


def text_search(sales: DataFrame, term: str, columns: tuple[str, ...] = ("produto", "categoria", "marca", "cliente", "pedido")) -> DataFrame:
    """Lines where ``term`` is a literal, case-insensitive substring of any column."""
    hit = F.lit(False)
    for c in columns:
        hit = hit | contains_literal(F.col(c), term)
    return sales.filter(hit).select("linha")


def overview(sales: DataFrame) -> DataFrame:
    """One-row overview: totals, distinct counts, tickets and both margin flavours."""
    base = sales.select(
        "*",
        r2(F.col("quantidade") * F.col("custo_unitario")).alias("__custo"),
    )
    lucro = (F.col("valor_total") - F.col("__custo")).cast("decimal(18,2)")
    margem = (
        F.when(F.col("valor_total").isNull() | lucro.isNull(), F.lit(None).cast("double"))
        .when(F.col("valor_total") <= 0, F.lit(0.0))
        .otherwise(F.try_divide(lucro.cast("double"), F.col("valor_total").cast("double")))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    agg = base.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum(_value()).cast(SUM20).alias("receita"),
        F.sum(F.coalesce(F.col("quantidade"), F.lit(0).cast("decimal(14,4)"))).cast("decimal(20,4)").alias("unidades"),
        F.sum(F.coalesce(lucro, zero)).cast(SUM20).alias("lucro"),
        F.sum(F.coalesce(r2(F.col("valor_total") * F.col("aliq_icms")), zero)).cast(SUM20).alias("imposto"),
        F.count_distinct("pedido").alias("pedidos"),
        F.count_distinct("produto").alias("produtos"),
        F.count_distinct("cliente").alias("clientes"),
        F.avg(margem).alias("margem_media"),
    )
    return agg.select(
        "linhas", "receita", "unidades", "lucro", "imposto", "pedidos", "produtos", "clientes",
        F.try_divide(F.col("receita").cast("double"), F.col("linhas").cast("double")).alias("ticket_linha"),
        F.try_divide(F.col("receita").cast("double"), F.col("pedidos").cast("double")).alias("ticket_pedido"),
        safe_ratio(F.col("lucro"), F.col("receita")).alias("margem_ponderada"),
        "margem_media",
    )


def revenue_share(sales: DataFrame, dim: str) -> DataFrame:
    """Revenue and share of the total per value of a low-cardinality dimension."""
    per = sales.groupBy(dim).agg(F.sum(_value()).cast(SUM20).alias("receita"))
    # One row per channel-like value: a window over the aggregate is cheap.
    total = F.sum("receita").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("receita").desc(), F.col(dim).asc()))
    return per.select(
        dim,
        "receita",
        F.when(total > 0, F.col("receita").cast("double") / total.cast("double")).otherwise(F.lit(0.0)).alias("share"),
        rank.cast("int").alias("posicao"),
    )


def weekly_series(sales: DataFrame) -> DataFrame:
    """Gross and net revenue per Monday-to-Sunday week; weeks without rows are absent."""
    dated = sales.filter(F.col("data").isNotNull())
    return dated.groupBy(week_start(F.col("data")).alias("semana")).agg(
        F.sum(_value()).cast(SUM20).alias("bruta"),
        F.sum(_net_value()).cast(SUM20).alias("liquida"),
    )


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    dated = sales.filter(F.col("data").isNotNull())
    return dated.groupBy(
        F.date_format("data", "EEEE").alias("dia"),
        (F.weekday("data") + 1).cast("int").alias("ordem"),
    ).agg(F.sum(_value()).cast(SUM20).alias("receita"))


def product_scorecard(sales: DataFrame) -> DataFrame:
    return sales.groupBy("produto").agg(
        F.sum(_value()).cast(SUM20).alias("receita"),
        F.sum(F.coalesce(F.col("quantidade"), F.lit(0).cast("decimal(14,4)"))).cast("decimal(20,4)").alias("unidades"),
        F.avg(F.col("valor_total").cast("double")).alias("valor_medio"),
        F.count_distinct("pedido").alias("pedidos"),
    )


def margin_by_category(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("categoria").agg(
        F.sum(_value()).cast(SUM20).alias("receita"),
        F.sum(_line_cost()).cast("decimal(24,4)").alias("custo"),
    )
    lucro = (F.col("receita") - F.col("custo")).cast("decimal(24,4)")
    den = F.when(F.col("receita") == 0, F.lit(1.0)).otherwise(F.col("receita").cast("double"))
    return per.select("categoria", "receita", "custo", lucro.alias("lucro"), (lucro.cast("double") / den).alias("margem"))


def revenue_hierarchy(sales: DataFrame) -> DataFrame:
    """Subtotals for category, brand and product plus the grand total (a rollup)."""
    rolled = sales.rollup("categoria", "marca", "produto").agg(
        F.sum(_value()).cast(SUM20).alias("receita"),
        F.grouping_id().alias("__g"),
    )
    nivel = F.lit(3) - (F.col("__g").bitwiseAND(1) + F.shiftright("__g", 1).bitwiseAND(1) + F.shiftright("__g", 2).bitwiseAND(1))
    return rolled.select(nivel.cast("int").alias("nivel"), "categoria", "marca", "produto", "receita")


def fiscal_summary(sales: DataFrame) -> DataFrame:
    """Revenue per (cfop, uf, cst_icms); blank codes are NULL and NULL is a key."""
    keyed = sales.select(
        F.when(~is_blank("cfop"), F.col("cfop")).alias("cfop"),
        "uf",
        F.when(~is_blank("cst_icms"), F.col("cst_icms")).alias("cst_icms"),
        "valor_total",
    )
    return keyed.groupBy("cfop", "uf", "cst_icms").agg(
        F.sum("valor_total").cast(SUM20).alias("valor"),
        F.count(F.lit(1)).alias("linhas"),
    )


def _variation(atual: Column, anterior: Column) -> Column:
    return F.when(anterior == 0, F.when(atual == 0, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise((atual - anterior) / anterior)


def compare_periods(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue, orders, units and ticket against the preceding equal-length period (one scan)."""
    days = (end - start).days + 1
    prev_start = start - dt.timedelta(days=days)
    day = F.col("data").cast("date")
    cur = (day >= F.lit(start)) & (day <= F.lit(end))
    prev = (day >= F.lit(prev_start)) & (day < F.lit(start))
    scoped = sales.filter(F.col("data").isNotNull() & (cur | prev)).select(
        cur.alias("__cur"), _value().alias("__v"), "pedido",
        F.coalesce(F.col("quantidade"), F.lit(0).cast("decimal(14,4)")).alias("__q"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    a = scoped.agg(
        F.coalesce(F.sum(F.when(F.col("__cur"), F.col("__v"))), zero).cast("double").alias("r1"),
        F.coalesce(F.sum(F.when(~F.col("__cur"), F.col("__v"))), zero).cast("double").alias("r0"),
        F.count_distinct(F.when(F.col("__cur"), F.col("pedido"))).cast("double").alias("p1"),
        F.count_distinct(F.when(~F.col("__cur"), F.col("pedido"))).cast("double").alias("p0"),
        F.coalesce(F.sum(F.when(F.col("__cur"), F.col("__q"))), zero).cast("double").alias("u1"),
        F.coalesce(F.sum(F.when(~F.col("__cur"), F.col("__q"))), zero).cast("double").alias("u0"),
    )
    t1 = F.when(F.col("p1") > 0, F.col("r1") / F.col("p1")).otherwise(F.lit(0.0))
    t0 = F.when(F.col("p0") > 0, F.col("r0") / F.col("p0")).otherwise(F.lit(0.0))
    rows = a.select(F.explode(record_array(("metrica", "atual", "anterior"), [
        ("receita", F.col("r1"), F.col("r0")),
        ("pedidos", F.col("p1"), F.col("p0")),
        ("unidades", F.col("u1"), F.col("u0")),
        ("ticket", t1, t0),
    ])).alias("m")).select("m.*")
    return rows.withColumn("variacao", _variation(F.col("atual"), F.col("anterior")))


DEFAULT_GOALS = (("receita_liquida", 300000.0), ("margem", 0.20), ("ticket", 450.0), ("vendas", 1000.0))


def goal_attainment(sales: DataFrame, goals: tuple[tuple[str, float], ...] = DEFAULT_GOALS) -> DataFrame:
    """Overall KPIs against goals with a traffic-light status."""
    k = overall_kpis(sales, dated_only=True)
    rows = k.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).cast("double").alias("atual"), F.lit(float(g)).alias("meta")) for m, g in goals])).alias("g")
    ).select("g.*")
    razao = F.when(F.col("meta") <= 0, F.lit(0.0)).otherwise(F.col("atual") / F.col("meta"))
    status = (
        F.when(F.col("meta") <= 0, F.lit("neutro"))
        .when(razao >= 1, F.lit("verde"))
        .when(razao >= 0.9, F.lit("amarelo"))
        .otherwise(F.lit("vermelho"))
    )
    return rows.select("metrica", "atual", "meta", razao.alias("razao"), status.alias("status"))


def insights(sales: DataFrame) -> DataFrame:
    """Leading product, channel and category with share flags, plus margin and void flags."""
    leaders = sales.select(
        _value().alias("__v"),
        F.explode(record_array(("insight", "chave"), [
            ("produto", F.col("produto")), ("canal", F.col("canal")), ("categoria", F.col("categoria")),
        ])).alias("d"),
    ).groupBy("d.insight", "d.chave").agg(F.sum("__v").alias("receita"))
    top = leaders.groupBy("insight").agg(
        F.min_by("chave", F.struct((-F.col("receita")).alias("r"), F.col("chave").alias("k"))).alias("chave"),
        F.max("receita").alias("receita"),
        F.sum("receita").alias("total"),
    )
    share = F.when(F.col("total") > 0, F.col("receita").cast("double") / F.col("total").cast("double")).otherwise(F.lit(0.0))
    limit = F.when(F.col("insight") == "produto", F.lit(0.25)).when(F.col("insight") == "canal", F.lit(0.60))
    top_rows_df = top.select("insight", "chave", share.alias("valor"), F.coalesce(share > limit, F.lit(False)).alias("alerta"))
    k = overall_kpis(sales, dated_only=False)
    no_key = F.lit(None).cast("string")
    flags = k.select(F.explode(record_array(("insight", "chave", "valor", "alerta"), [
        ("margem", no_key, F.col("margem"), (F.col("margem") < 0.10) | (F.col("margem") > 0.30)),
        ("impacto", no_key, F.col("impacto").cast("double"), F.col("impacto") > 0),
    ])).alias("f")).select("f.*")
    return top_rows_df.unionByName(flags)


def facet_values(sales: DataFrame) -> DataFrame:
    """Filter choices: categories, brands per category, products per brand, date bounds."""
    names = ("dimensao", "pai", "valor")
    no_parent = F.lit(None).cast("string")
    facets = sales.select(F.explode(record_array(names, [
        ("categoria", no_parent, F.col("categoria")),
        ("marca", F.col("categoria"), F.col("marca")),
        ("produto", F.col("marca"), F.col("produto")),
    ])).alias("f")).select("f.*").filter(F.col("valor").isNotNull()).distinct()
    bounds = sales.agg(F.min("data").alias("lo"), F.max("data").alias("hi")).select(F.explode(record_array(names, [
        ("data_min", no_parent, F.date_format("lo", "yyyy-MM-dd")),
        ("data_max", no_parent, F.date_format("hi", "yyyy-MM-dd")),
    ])).alias("f")).select("f.*").filter(F.col("valor").isNotNull())
    return facets.unionByName(bounds)


NUMERIC_SALES_COLUMNS = ("quantidade", "preco_unitario", "valor_total", "custo_unitario")


def column_stats(sales: DataFrame, columns: tuple[str, ...] = NUMERIC_SALES_COLUMNS) -> DataFrame:
    """Mean, maximum and minimum of numeric columns as (coluna, metrica, valor) rows."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__media"), F.max(v).alias(f"{c}__maximo"), F.min(v).alias(f"{c}__minimo")]
    wide = sales.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("coluna"), F.lit(m).alias("metrica"), F.col(f"{c}__{m}").alias("valor"))
        for c in columns for m in ("media", "maximo", "minimo")
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def revenue_by_state(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("uf").isin(*STATES)).groupBy("uf").agg(
        F.sum(_value()).cast(SUM20).alias("receita"),
        F.count(F.lit(1)).alias("linhas"),
    )


def revenue_map(sales: DataFrame) -> DataFrame:
    """Revenue of each state with the place of its bubble on a map; unknown states drop.

    ``share`` is the state's part of the revenue of all states on the map.
    """
    places = F.create_map(*[
        part for uf, (lat, lon) in STATE_CENTRES.items() for part in (F.lit(uf), F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")))
    ])
    # At most one row per state is left here, so one window over all of them is small.
    by_state = revenue_by_state(sales).withColumn("place", places[F.col("uf")])
    total = F.sum("receita").over(Window.partitionBy()).cast("double")
    return by_state.select("uf", "receita", safe_ratio(F.col("receita").cast("double"), total).alias("share"), "place.lat", "place.lon")


def abc_curve(sales: DataFrame) -> DataFrame:
    """ABC classes of products by revenue: A up to 80% of the total, B up to 95%, else C.

    Ranking and the cumulative sum are computed per value range in parallel;
    the class compares exact decimal amounts.
    """
    # One row per product, read twice (range bounds, then ranks): stored once.
    per = materialize(sales.groupBy("produto").agg(F.sum(_value()).cast(SUM20).alias("receita")))
    with_total = ranked_running_total(
        per, "receita", True, [F.col("produto").asc()], value="receita", running_name="__acc", total_name="__total"
    )
    positive = F.col("__total") > 0
    share = F.when(positive, F.col("receita").cast("double") / F.col("__total").cast("double")).otherwise(F.lit(0.0))
    acumulado = F.when(positive, F.col("__acc").cast("double") / F.col("__total").cast("double")).otherwise(F.lit(0.0))
    classe = (
        F.when(~positive, F.lit("A"))
        .when(F.col("__acc") <= F.col("__total") * F.lit(0.80).cast("decimal(3,2)"), F.lit("A"))
        .when(F.col("__acc") <= F.col("__total") * F.lit(0.95).cast("decimal(3,2)"), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return with_total.select(
        "produto", "receita", F.col("posicao").cast("bigint").alias("posicao"),
        share.alias("share"), acumulado.alias("acumulado"), classe.alias("classe"),
    )


def abc_summary(curve: DataFrame) -> DataFrame:
    return curve.groupBy("classe").agg(
        F.sum("receita").cast(SUM20).alias("receita"),
        F.sum("share").alias("share"),
        F.count(F.lit(1)).alias("produtos"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    dated = sales.filter(F.col("data").isNotNull())
    return dated.groupBy(F.col("data").cast("date").alias("dia")).agg(F.sum(_value()).cast(SUM20).alias("receita"))


def moving_average(sales: DataFrame, n: int = 7) -> DataFrame:
    """Daily revenue with the mean of the last ``n`` observed days (days are bounded)."""
    w = Window.orderBy("dia").rowsBetween(-(n - 1), 0)
    return daily_revenue(sales).withColumn("media_7", F.avg(F.col("receita").cast("double")).over(w))


def monthly_net_change(kpis: DataFrame) -> DataFrame:
    """Net revenue per month with the change from the previous observed month."""
    w = Window.orderBy("mes")
    anterior = F.lag("receita_liquida").over(w)
    base = kpis.select("mes", F.col("receita_liquida").alias("liquida"), anterior.alias("anterior"))
    variacao = (F.col("liquida") - F.col("anterior")).cast("decimal(18,2)")
    return base.select(
        "mes", "liquida", "anterior", variacao.alias("variacao"),
        F.when(F.col("anterior") != 0, variacao.cast("double") / F.col("anterior").cast("double")).alias("variacao_rel"),
        (variacao >= 0).alias("sobe"),
    )


def compare_last_months(sales: DataFrame) -> DataFrame:
    """KPIs of the two latest months with a non-void row, latest against previous."""
    kpis = monthly_kpis(sales)
    active = sales.filter(F.col("data").isNotNull() & ~F.col("void")).select(month_start(F.col("data")).alias("mes")).distinct()
    # Months are bounded (one row each), so ranking them in one window is cheap.
    last_two = active.withColumn("__r", F.row_number().over(Window.orderBy(F.col("mes").desc()))).filter(F.col("__r") <= 2)
    both = kpis.join(last_two, "mes")
    metrics = ("receita_liquida", "ticket", "vendas", "margem")
    cur = both.filter(F.col("__r") == 1)
    prev = both.filter(F.col("__r") == 2)
    cur_rows = cur.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x")).select("x.*")
    prev_rows = prev.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x")).select("x.*")
    out = cur_rows.alias("c").join(prev_rows.alias("p"), "metrica", "left")
    delta = F.col("c.v") - F.col("p.v")
    return out.select(
        "metrica", F.col("c.v").alias("atual"), F.col("p.v").alias("anterior"), delta.alias("delta"),
        F.when(F.col("p.v") != 0, delta / F.col("p.v")).alias("delta_rel"),
    )


def align_daily_periods(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day of a period beside the same day of the preceding equal-length period."""
    days = (end - start).days + 1
    prev_start = start - dt.timedelta(days=days)
    daily = daily_revenue(sales.filter(
        (F.col("data").cast("date") >= F.lit(prev_start)) & (F.col("data").cast("date") <= F.lit(end))
    ))
    spine = sales.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dia"))
    spine = spine.withColumn("dia_anterior", F.date_sub("dia", days))
    zero = F.lit(0).cast(SUM20)
    cur = daily.select(F.col("dia"), F.col("receita").alias("atual"))
    prev = daily.select(F.col("dia").alias("dia_anterior"), F.col("receita").alias("anterior"))
    # Both sides hold at most one row per day of a bounded period.
    return (
        spine.join(F.broadcast(cur), "dia", "left").join(F.broadcast(prev), "dia_anterior", "left")
        .select("dia", F.coalesce("atual", zero).alias("atual"), "dia_anterior", F.coalesce("anterior", zero).alias("anterior"))
    )


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    per = sales.groupBy("produto").agg(F.sum(_value()).cast(SUM20).alias("receita"))
    return top_rows(per, [F.col("receita").desc(), F.col("produto").asc()], n).select("posicao", "produto", "receita")


def page_of_lines(sales: DataFrame, page: int, size: int) -> DataFrame:
    """One page of lines in file order, with each row's position in the whole order."""
    rows = materialize(sales.select("linha"))
    n = rows.count()
    last_page = max(1, -(-n // size))
    page = min(max(page, 1), last_page)
    lo, hi = (page - 1) * size + 1, page * size
    ranked = ranked_running_total(rows, "linha", False, [], value=None)
    return ranked.filter((F.col("posicao") >= lo) & (F.col("posicao") <= hi)).select(F.col("posicao").cast("bigint"), "linha")


def net_and_tax(sales: DataFrame) -> DataFrame:
    """Net value after discount and estimated ICMS, each rounded half up to cents."""
    gross = (F.col("preco_unitario") * F.col("quantidade")).cast("decimal(24,6)")
    net = gross * (F.lit(1).cast("decimal(1,0)") - F.col("desconto"))
    return sales.select("linha", r2(net).alias("liquido"), r2(net * F.col("aliq_icms")).alias("imposto"))


def sale_labels(sales: DataFrame) -> DataFrame:
    alto = F.coalesce(F.col("valor_total") > 2500, F.lit(False))
    fraude = F.coalesce(
        (F.col("desconto") >= 0.10) & contains_literal(F.col("forma_pagamento"), "boleto") & (F.col("valor_total") >= 2000),
        F.lit(False),
    )
    return sales.select("linha", alto.cast("int").alias("alto_valor"), fraude.cast("int").alias("fraude_simulada"))


def formatted_monthly_report(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "mes",
        brl(F.col("receita_liquida")).alias("liquida"),
        integer_text(F.col("vendas")).alias("vendas"),
        percent_text(F.col("margem")).alias("margem"),
    )


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (mergeable partial sketches)."""
    dated = sales.filter(F.col("data").isNotNull())
    return dated.groupBy(month_start(F.col("data")).alias("mes")).agg(
        F.approx_count_distinct("cliente", rsd).cast("bigint").alias("clientes")
    )


def drilldown(sales: DataFrame, dim: str, value: str, detail_rows: int = 500, top: int = 10) -> DataFrame:
    """Detail lines, top products and monthly net series for one dimension value.

    Returns one long table; ``secao`` tells the three parts apart. The detail
    part is a display page of the newest lines, so its limit is the feature.
    """
    scoped = sales.filter(F.col(dim) == value)
    detail = top_rows(scoped, [F.col("data").desc_nulls_last(), F.col("linha").desc()], detail_rows).select(
        F.lit("detalhe").alias("secao"), F.col("posicao").cast("int").alias("posicao"), F.col("linha"),
        F.col("produto").alias("chave"), F.col("valor_total").cast(SUM20).alias("valor"),
    )
    tops = top_products(scoped, top).select(
        F.lit("top_produtos").alias("secao"), "posicao", F.lit(None).cast("bigint").alias("linha"),
        F.col("produto").alias("chave"), F.col("receita").alias("valor"),
    )
    series = monthly_kpis(scoped).select(
        F.lit("serie_mensal").alias("secao"), F.lit(None).cast("int").alias("posicao"), F.lit(None).cast("bigint").alias("linha"),
        F.date_format("mes", "yyyy-MM").alias("chave"), F.col("receita_liquida").cast(SUM20).alias("valor"),
    )
    return detail.unionByName(tops).unionByName(series)


def rolling_distinct(sales: DataFrame, columns: dict[str, str], windows: tuple[int, ...]) -> DataFrame:
    """Exact distinct values of some columns over sliding windows of calendar days.

    ``columns`` maps the names of the counts to the columns counted. Returns
    ``dia``, ``janela`` (length in days; the window ends with ``dia``) and the
    counts, for every day with rows. NULL isn't counted.

    A value counts from each of its days until the window has passed or its
    next day comes, so it enters and leaves a running count once each time; no
    window's values are ever gathered.
    """
    dated = sales.where("data IS NOT NULL").select(F.col("data").cast("date").alias("dia"), *set(columns.values()))
    dated = materialize(dated, "dias")
    lengths = F.explode(F.array(*[F.lit(w) for w in windows])).alias("janela")
    parts = [dated.select("dia").distinct().select("dia", lengths, F.lit(True).alias("vendas"), *[F.lit(0).alias(name) for name in columns])]
    for name, column in columns.items():
        active = dated.where(F.col(column).isNotNull()).select(column, "dia").distinct()
        following = F.lead("dia").over(Window.partitionBy(column).orderBy("dia"))
        spans = active.withColumn("seguinte", following).select("dia", "seguinte", lengths)
        leaves = F.least(F.date_add("dia", F.col("janela")), "seguinte")
        steps = F.explode(F.array(F.struct(F.col("dia"), F.lit(1).alias("n")), F.struct(leaves.alias("dia"), F.lit(-1).alias("n"))))
        steps = spans.select("janela", steps.alias("p")).groupBy("p.dia", "janela").agg(F.sum("p.n").alias("n"))
        parts.append(steps.select("dia", "janela", F.lit(False).alias("vendas"), *[F.col("n") if c == name else F.lit(0) for c in columns]))
    daily = reduce(DataFrame.union, parts).groupBy("dia", "janela").agg(F.max("vendas").alias("vendas"), *[F.sum(c).alias(c) for c in columns])
    # One row per day and length.
    running = Window.partitionBy("janela").orderBy("dia")
    counted = daily.select("dia", "janela", "vendas", *[F.sum(c).over(running).alias(c) for c in columns])
    return counted.where("vendas").drop("vendas")
