"""Invoices: current headers, line pricing, ICMS-ST and DIFAL, totals, nesting.

Headers arrive repeatedly (a newer receipt replaces an older one), lines carry
exact repeats, and taxes depend on the header's states, the recipient, the
product and two small reference tables. The plan:

* current headers: one ``groupBy(id)`` with ``max_by`` (partial aggregation
  map-side, so a hot id does not pile up in one task);
* lines join their header on ``nf_id``; the join output is hash-partitioned by
  ``nf_id``, which also satisfies the later dedup on ``(nf_id, item)``, so the
  dedup adds no shuffle;
* rule matching ships the rule table once per executor as one sorted array per
  state pair and picks the first applicable rule with ``filter`` - item lines
  are never shuffled for it;
* state rates (27 rows plus unknown codes) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.codes import normalize_code, region_of, state_or_null
from notaflow.functions.dates import month_start
from notaflow.functions.numbers import MONEY, r2
from notaflow.functions.text import fold_key
from notaflow.operators.joins import bounded_broadcast
from notaflow.session import materialize

HEADER_COLUMNS = (
    "id", "filial_id", "emitente_id", "destinatario_id", "numero", "serie", "modelo", "tipo_operacao",
    "uf_origem", "uf_destino", "ind_final", "data_emissao", "status", "estoque_postado", "recebido_em",
)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Codes normalised: type and status folded to upper-case ASCII, states validated."""
    return headers.select(
        *[
            fold_key(c).alias(c) if c in ("tipo_operacao", "status")
            else state_or_null(c).alias(c) if c in ("uf_origem", "uf_destino")
            else F.col(c)
            for c in HEADER_COLUMNS
        ]
    )


def current_headers(headers: DataFrame) -> DataFrame:
    """One row per invoice id: the newest receipt, with codes normalised.

    Rows equal in id and receipt time are copies, so the pick is
    deterministic. The result does not depend on input order or batching:
    merging a snapshot with a new batch gives the same table as merging all
    rows at once (see :func:`merge_headers`).
    """
    others = [c for c in HEADER_COLUMNS if c != "id"]
    newest = headers.groupBy("id").agg(F.max_by(F.struct(*others), "recebido_em").alias("h"))
    return normalize_headers(newest.select("id", *[F.col(f"h.{c}").alias(c) for c in others]))


def merge_headers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into a current-header snapshot: a newer receipt replaces an older one."""
    rows = batch.select(*HEADER_COLUMNS)
    if current is not None:
        rows = current.select(*HEADER_COLUMNS).unionByName(rows)
    return current_headers(rows)


def first_receipt_headers(headers: DataFrame) -> DataFrame:
    """One row per invoice id: the earliest received version, copied unchanged."""
    others = [c for c in HEADER_COLUMNS if c != "id"]
    first = headers.groupBy("id").agg(F.min_by(F.struct(*others), "recebido_em").alias("h"))
    return first.select("id", *[F.col(f"h.{c}").alias(c) for c in others])


def distinct_lines(items: DataFrame) -> DataFrame:
    """Exact repeated lines once.

    Rows equal in (nf_id, item) are copies of each other, so dropping exact
    repeats leaves one row per line. ``distinct`` runs as a hash aggregate
    (with partial aggregation before the shuffle); keeping one row per key
    of several differing rows would need a sort-based ``first`` instead.
    """
    return items.distinct()


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Effective unit price, gross and total value of every line.

    A NULL or zero unit price takes the product's list price (0 without one).
    ``v_bruto = r(qtd x price)``; ``v_total = r(v_bruto - desconto + frete +
    seguro + outras)`` with NULL charges as 0.
    """
    prices = products.select(F.col("id").alias("__pid"), F.col("preco_venda").alias("__lista"))
    joined = lines.join(prices, lines["produto_id"] == prices["__pid"], "left")
    unit = F.when(
        F.col("v_unit").isNull() | (F.col("v_unit") == 0), F.coalesce(F.col("__lista"), _zero())
    ).otherwise(F.col("v_unit")).cast(MONEY)
    bruto = r2(F.col("qtd") * unit)
    total = r2(
        bruto - F.coalesce(F.col("desconto"), _zero()) + F.coalesce(F.col("frete"), _zero())
        + F.coalesce(F.col("seguro"), _zero()) + F.coalesce(F.col("outras"), _zero())
    )
    return joined.withColumns({"v_unit_efetivo": unit, "v_bruto": bruto, "v_total": total}).drop("__pid", "__lista")


def lines_with_headers(items: DataFrame, headers: DataFrame, header_columns: list[str]) -> DataFrame:
    """Distinct lines with columns of their current header (NULL without one).

    The dedup runs after the join: the join leaves rows partitioned by
    ``nf_id``, which already groups each (nf_id, item), so no extra shuffle.
    """
    h = headers.select(F.col("id").alias("__hid"), *header_columns)
    joined = items.join(h, items["nf_id"] == h["__hid"], "left").drop("__hid")
    return distinct_lines(joined)


def interstate_rate(uf_origem: Column, uf_destino: Column, importado: Column) -> Column:
    """4% for imported goods; 7% from S/SE to N/NE/CO; otherwise 12%, same state included."""
    south = region_of(uf_origem).isin("S", "SE")
    north = region_of(uf_destino).isin("N", "NE", "CO")
    rate = F.when(F.coalesce(importado, F.lit(False)), F.lit(4)).when(south & north, F.lit(7)).otherwise(F.lit(12))
    return rate.cast("decimal(7,4)")


def _line_code(c: str, width: int) -> Column:
    return normalize_code(c, width, blank_as_null=True)


def rule_arrays(rules: DataFrame) -> DataFrame:
    """Active rules grouped per state pair, each group sorted by precedence.

    Precedence: highest priority, then highest specificity (NCM 4 + CEST 2 +
    CFOP 1), then lowest id. The result has one row per state pair.
    """
    spec = (
        F.when(F.col("ncm").isNotNull(), 4).otherwise(0)
        + F.when(F.col("cest").isNotNull(), 2).otherwise(0)
        + F.when(F.col("cfop").isNotNull(), 1).otherwise(0)
    )
    keyed = rules.filter(F.col("ativo")).select(
        "uf_origem", "uf_destino",
        F.struct(
            (-F.col("prioridade")).alias("k1"), (-spec).alias("k2"), F.col("id").alias("k3"),
            "id", "ncm", "cest", "cfop", "vig_ini", "vig_fim", "mva", "red_bc_st",
            "aliq_icms_interna_dest", "aliq_fcp_dest",
        ).alias("r"),
    )
    return keyed.groupBy(F.col("uf_origem").alias("__ro"), F.col("uf_destino").alias("__rd")).agg(
        F.sort_array(F.collect_list("r")).alias("__regras")
    )


def match_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``regra``: the applicable ICMS-ST rule struct of each line, NULL if none.

    ``lines`` needs ``uf_origem``, ``uf_destino``, ``data_emissao`` and the
    line's ``ncm``, ``cest``, ``cfop``. A rule applies when its validity covers
    the date and each of its codes is NULL or equals the line's normalised code.
    """
    arrays = bounded_broadcast(rule_arrays(rules), measured=rules)
    # The line's codes are normalised once per line, outside the per-rule lambda.
    coded = lines.withColumns({"__ncm": _line_code("ncm", 8), "__cest": _line_code("cest", 7), "__cfop": _line_code("cfop", 4)})
    joined = coded.join(
        arrays, (coded["uf_origem"] == arrays["__ro"]) & (coded["uf_destino"] == arrays["__rd"]), "left"
    )
    ncm, cest, cfop = F.col("__ncm"), F.col("__cest"), F.col("__cfop")
    d = F.col("data_emissao")

    def applies(r: Column) -> Column:
        return (
            (r["vig_ini"] <= d)
            & (r["vig_fim"].isNull() | (d <= r["vig_fim"]))
            & (r["ncm"].isNull() | (r["ncm"] == ncm))
            & (r["cest"].isNull() | (r["cest"] == cest))
            & (r["cfop"].isNull() | (r["cfop"] == cfop))
        )

    winner = F.get(F.filter(F.col("__regras"), lambda r: F.coalesce(applies(r), F.lit(False))), 0)
    return joined.withColumn("regra", F.when(d.isNotNull(), winner)).drop("__ro", "__rd", "__regras", "__ncm", "__cest", "__cfop")


def with_state_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Destination internal ICMS and FCP rates (percent; NULL when the state is absent)."""
    r = bounded_broadcast(rates.select(
        F.col("uf").alias("__uf"), F.col("aliq_icms_interna").alias("__icms_dest"), F.col("aliq_fcp").alias("__fcp_dest")
    ))
    return lines.join(r, lines["uf_destino"] == r["__uf"], "left").drop("__uf")


def _pct(c: Column) -> Column:
    return c * F.lit(0.01).cast("decimal(3,2)")


def st_columns(v: Column, inter_pct: Column, rule: Column, icms_dest: Column, fcp_dest: Column) -> dict[str, Column]:
    """ICMS-ST base, own ICMS, ST and FCP-ST of a line, NULL without a rule.

    A non-zero rule rate overrides the destination state's rate.
    """
    zero_rate = F.lit(0).cast("decimal(7,4)")
    internal = F.when(
        rule["aliq_icms_interna_dest"].isNotNull() & (rule["aliq_icms_interna_dest"] != 0), rule["aliq_icms_interna_dest"]
    ).otherwise(F.coalesce(icms_dest, zero_rate))
    fcp = F.when(
        rule["aliq_fcp_dest"].isNotNull() & (rule["aliq_fcp_dest"] != 0), rule["aliq_fcp_dest"]
    ).otherwise(F.coalesce(fcp_dest, zero_rate))
    one = F.lit(1).cast("decimal(1,0)")
    base = r2(v * (one + _pct(rule["mva"])) * (one - _pct(rule["red_bc_st"])))
    own = r2(v * _pct(inter_pct))
    st = F.greatest(r2(base * _pct(internal) - own), _zero())
    fcp_st = r2(base * _pct(fcp))
    has = rule.isNotNull()
    return {
        "v_bc_st": F.when(has, base),
        "v_icms_proprio": F.when(has, own),
        "v_icms_st": F.when(has, st),
        "v_fcp_st": F.when(has, fcp_st),
    }


def difal_applies(ind_final: Column, uf_origem: Column, uf_destino: Column, ind_ie_dest: Column) -> Column:
    """Final consumer in another state who is not an ICMS contributor (indicator 9)."""
    non_contributor = ~F.coalesce(ind_ie_dest.isin(1, 2), F.lit(False))
    return F.coalesce(ind_final & (uf_origem != uf_destino) & non_contributor, F.lit(False))


def difal_columns(v: Column, inter_pct: Column, applies: Column, icms_dest: Column, fcp_dest: Column, share: int = 100) -> dict[str, Column]:
    """DIFAL total, destination and origin shares, and destination FCP; NULL when it does not apply."""
    zero_rate = F.lit(0).cast("decimal(7,4)")
    internal = _pct(F.coalesce(icms_dest, zero_rate))
    total = F.greatest(r2(v * (internal - _pct(inter_pct))), _zero())
    dest = r2(total * F.lit(share / 100).cast("decimal(5,4)"))
    return {
        "v_difal_total": F.when(applies, total),
        "v_icms_ufdest": F.when(applies, dest),
        "v_icms_ufremet": F.when(applies, (total - dest).cast(MONEY)),
        "v_fcp_ufdest": F.when(applies, r2(v * _pct(F.coalesce(fcp_dest, zero_rate)))),
    }


def headers_with_recipient(headers: DataFrame, people: DataFrame) -> DataFrame:
    """Current headers plus the recipient's contributor indicator and name."""
    p = people.select(F.col("id").alias("__pid"), F.col("ind_ie_dest").alias("__ind_ie_dest"), F.col("nome").alias("destinatario"))
    return headers.join(p, headers["destinatario_id"] == p["__pid"], "left").drop("__pid")


TAX_COLUMNS = (
    "nf_id", "item", "v_bruto", "v_total", "p_interestadual", "regra_id",
    "v_bc_st", "v_icms_proprio", "v_icms_st", "v_fcp_st",
    "v_difal_total", "v_icms_ufdest", "v_icms_ufremet", "v_fcp_ufdest",
)


def tax_lines(items: DataFrame, headers: DataFrame, products: DataFrame, people: DataFrame, rates: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct line priced and taxed: interstate rate, matched ST rule, ST and DIFAL.

    ``headers`` must be current headers; ``rules`` the imported rule table;
    ``rates`` the complete state rate table. Extra columns (charges, states,
    the matched rule) are kept for the totals and reports built on top.
    """
    h = headers_with_recipient(headers, people)
    lines = lines_with_headers(
        items, h, ["uf_origem", "uf_destino", "data_emissao", "ind_final", "status", "tipo_operacao", "__ind_ie_dest"]
    )
    priced = price_lines(lines, products)
    matched = match_rules(priced, rules)
    rated = with_state_rates(matched, rates)
    inter = interstate_rate(F.col("uf_origem"), F.col("uf_destino"), F.col("importado"))
    rated = rated.withColumn("p_interestadual", inter)
    v = F.col("v_total")
    st = st_columns(v, F.col("p_interestadual"), F.col("regra"), F.col("__icms_dest"), F.col("__fcp_dest"))
    applies = difal_applies(F.col("ind_final"), F.col("uf_origem"), F.col("uf_destino"), F.col("__ind_ie_dest"))
    difal = difal_columns(v, F.col("p_interestadual"), applies, F.col("__icms_dest"), F.col("__fcp_dest"))
    return rated.withColumns({"regra_id": F.col("regra.id"), **st, **difal})


def invoice_totals(taxed: DataFrame, headers: DataFrame) -> DataFrame:
    """Eleven totals per current invoice that has lines; ``v_nf`` excludes ST and DIFAL."""
    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), _zero())).cast(MONEY)

    sums = taxed.groupBy("nf_id").agg(
        total("v_bruto").alias("v_prod"),
        total("desconto").alias("v_desc"),
        total("frete").alias("v_frete"),
        total("seguro").alias("v_seg"),
        total("outras").alias("v_outro"),
        total("v_total").alias("v_nf"),
        total("v_icms_st").alias("total_icms_st"),
        total("v_fcp_st").alias("total_fcp_st"),
        total("v_icms_ufdest").alias("total_icms_ufdest"),
        total("v_icms_ufremet").alias("total_icms_ufremet"),
        total("v_fcp_ufdest").alias("total_fcp_ufdest"),
    )
    return sums.join(headers.select(F.col("id").alias("nf_id")), "nf_id", "left_semi")


# Standard rates of the line tax estimate, as fractions.
ESTIMATE_RATES = {"v_icms": "0.18", "v_pis": "0.0165", "v_cofins": "0.076"}


def estimate_line_taxes(priced_lines: DataFrame) -> DataFrame:
    """ICMS, PIS and COFINS at standard rates, zeroed for cancelled or headerless invoices.

    ``priced_lines`` are distinct priced lines with the current header's
    ``status`` (NULL without a header). ``v_bc`` always keeps the line value.
    """
    v = F.col("v_total")
    sign = F.signum(v).cast("decimal(1,0)")
    zeroed = F.col("status").isNull() | (F.col("status") == "CANCELADA")
    cols = {"v_bc": v, "valor": F.when(zeroed, _zero()).otherwise(v)}
    for name, rate in ESTIMATE_RATES.items():
        tax = (r2(F.abs(v) * F.lit(rate).cast("decimal(6,4)")) * sign).cast(MONEY)
        cols[name] = F.when(zeroed, _zero()).otherwise(tax)
    return priced_lines.withColumns(cols)


def estimate_by_destination(priced_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """The line estimate with ICMS at the rate of the destination state, and IPI at the line's own rate.

    A state that is unknown or has no rate counts with 18%. ``aliq_ipi``, in
    percent, is an optional column of the lines; without it, or where it is
    NULL, there is no IPI. Signs and zeroed lines are those of ``estimate_line_taxes``.
    """
    lines = with_state_rates(estimate_line_taxes(priced_lines), rates)
    icms = F.when(F.col("__icms_dest") > 0, F.col("__icms_dest")).otherwise(F.lit(18).cast("decimal(7,4)"))
    ipi = F.coalesce(F.col("aliq_ipi").cast("decimal(7,4)"), F.lit(0)) if "aliq_ipi" in lines.columns else F.lit(0)
    # Zeroed lines have a value of 0, and so no taxes.
    taxes = {name: (r2(F.abs("valor") * _pct(rate.cast("decimal(7,4)"))) * F.signum("valor").cast("decimal(1,0)")).cast(MONEY)
             for name, rate in {"v_icms": icms, "v_ipi": ipi}.items()}
    return lines.withColumns({**taxes, "aliq_icms": icms}).drop("__icms_dest", "__fcp_dest")


def rollup_estimates(estimates: DataFrame, headers: DataFrame) -> DataFrame:
    """Totals from the line estimates for every current invoice, 0 when it has no lines."""
    def total(c: Column) -> Column:
        return F.sum(F.coalesce(c, _zero()))

    sums = estimates.groupBy("nf_id").agg(
        total(F.col("valor")).cast(MONEY).alias("total_produtos"),
        total(F.col("frete")).cast(MONEY).alias("frete"),
        total(F.col("desconto")).cast(MONEY).alias("desconto"),
        (total(F.col("seguro")) + total(F.col("outras"))).cast(MONEY).alias("outros"),
        total(F.col("v_icms")).cast(MONEY).alias("v_icms"),
        total(F.col("v_pis")).cast(MONEY).alias("v_pis"),
        total(F.col("v_cofins")).cast(MONEY).alias("v_cofins"),
    )
    out = headers.select("id").join(sums, headers["id"] == sums["nf_id"], "left")
    money = ["total_produtos", "frete", "desconto", "outros", "v_icms", "v_pis", "v_cofins"]
    filled = out.select("id", *[F.coalesce(F.col(c), _zero()).alias(c) for c in money])
    nfe = r2(F.col("total_produtos") + F.col("frete") + F.col("outros") - F.col("desconto"))
    return filled.withColumn("total_nfe", nfe)


def fill_line_cfop(lines: DataFrame) -> DataFrame:
    """Keep a line's CFOP, or derive it from direction and whether the sale stays in the state."""
    from notaflow.functions.text import is_blank, trim_all

    same = F.coalesce(F.col("uf_origem") == F.col("uf_destino"), F.lit(False))
    suggested = (
        F.when(F.col("tipo_operacao") == "ENTRADA", F.when(same, F.lit("1102")).otherwise(F.lit("2102")))
        .when(F.col("tipo_operacao") == "SAIDA", F.when(same, F.lit("5102")).otherwise(F.lit("6102")))
    )
    blank = is_blank("cfop")
    return lines.select(
        "nf_id", "item",
        F.when(blank, suggested).otherwise(trim_all("cfop")).alias("cfop"),
        blank.alias("sugerido"),
    )


def nest_invoices(headers: DataFrame, lines: DataFrame, fields: list[str]) -> DataFrame:
    """One row per current invoice with its distinct lines as an array ordered by item.

    Invoices without lines get an empty array. The lines are grouped by
    invoice first (one shuffle on ``nf_id``) and then joined to the headers.
    """
    nested = lines.groupBy("nf_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("itens"))
    empty = F.array().cast(nested.schema["itens"].dataType)
    joined = headers.join(nested, headers["id"] == nested["nf_id"], "left")
    return joined.select("id", "status", F.coalesce(F.col("itens"), empty).alias("itens"))


def flatten_invoices(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_invoices`: one row per line (invoices without lines vanish)."""
    return nested.select(F.col("id").alias("nf_id"), F.explode("itens").alias("l")).select("nf_id", "l.*")


def product_pairs(sold: DataFrame) -> DataFrame:
    """Support and lift of every two products that share an invoice.

    ``sold`` has one row per invoice (``nf_id``) and product (``produto_id``).
    Pairs are counted before the products' own counts are joined to them.
    """
    invoices = sold.agg(F.count_distinct("nf_id")).first()[0]
    first, second = (sold.select("nf_id", F.col("produto_id").alias(name)) for name in ("produto_a", "produto_b"))
    pairs = first.join(second, "nf_id").filter("produto_a < produto_b").groupBy("produto_a", "produto_b")
    counted = pairs.agg(F.count(F.lit(1)).alias("notas"))
    for name in ("produto_a", "produto_b"):
        counted = counted.join(sold.groupBy(F.col("produto_id").alias(name)).agg(F.count(F.lit(1)).alias(f"notas_{name}")), name)
    together = F.col("notas").cast("double")
    return counted.select(
        "produto_a", "produto_b", "notas", (together / F.lit(invoices)).alias("suporte"),
        (together * F.lit(invoices) / (F.col("notas_produto_a").cast("double") * F.col("notas_produto_b"))).alias("lift"),
    )


def status_history(received: DataFrame) -> DataFrame:
    """Periods in which each invoice kept its status: ``id``, ``desde``, ``ate`` (NULL: still), ``status``, ``versoes``.

    All received versions count, in the order of their receipt and whatever
    order they come in; exact repeats count once.
    """
    versions = received.select("id", "recebido_em", fold_key("status").alias("status")).distinct()
    invoice = Window.partitionBy("id").orderBy("recebido_em")
    # Versions of one invoice are few.
    changed = (F.row_number().over(invoice) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(invoice))
    periods = versions.withColumn("muda", changed.cast("int")).withColumn("periodo", F.sum("muda").over(invoice))
    found = periods.groupBy("id", "periodo").agg(
        F.min("recebido_em").alias("desde"), F.first("status").alias("status"), F.count(F.lit(1)).alias("versoes")
    )
    until = F.lead("desde").over(Window.partitionBy("id").orderBy("periodo"))
    return found.select("id", "desde", until.alias("ate"), "status", "versoes")


def close_icms_periods(estimates: DataFrame, headers: DataFrame) -> DataFrame:
    """ICMS account of every branch and month of issue: debits, credits, what is due and the credit carried on.

    ``estimates`` are the lines of ``estimate_line_taxes``, ``headers`` current
    headers. The credit left after a month is the running total of credits
    less debits, measured from its lowest level so far (or zero), so no month
    waits for the one before.
    """
    amount = "decimal(20,2)"
    issued = headers.where("status = 'EMITIDA' AND tipo_operacao IN ('SAIDA', 'ENTRADA') AND data_emissao IS NOT NULL")
    taxes = estimates.groupBy("nf_id").agg(F.sum("v_icms").alias("icms"))
    sides = [F.sum(F.when(F.col("tipo_operacao") == way, F.coalesce("icms", _zero())).otherwise(_zero())).cast(amount) for way in ("SAIDA", "ENTRADA")]
    monthly = issued.join(taxes, F.col("id") == F.col("nf_id"), "left").groupBy("filial_id", month_start(F.col("data_emissao")).alias("mes")).agg(
        sides[0].alias("debito"), sides[1].alias("credito")
    )
    # One row per month.
    branch = Window.partitionBy("filial_id").orderBy("mes")
    level = monthly.withColumn("nivel", F.sum(F.col("credito") - F.col("debito")).over(branch))
    left = F.col("nivel") - F.least(F.min("nivel").over(branch), _zero())
    closed = level.withColumn("credito_final", left.cast(amount))
    closed = closed.withColumn("credito_anterior", F.coalesce(F.lag("credito_final").over(branch), _zero()).cast(amount))
    due = F.greatest(F.col("debito") - F.col("credito") - F.col("credito_anterior"), _zero())
    return closed.select("filial_id", "mes", "debito", "credito", "credito_anterior", due.cast(amount).alias("a_recolher"), "credito_final")


def rebill_cancelled_sales(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """All lines of the drafts that take over lines of cancelled sales, numbered anew.

    A recipient's cancelled sales go to their newest draft. Lines of unknown
    products or without a positive quantity stay behind. Returns the columns of
    ``items`` with ``origem_nf_id`` (NULL: the draft's own line) and ``item_novo``.
    """
    sales = headers.where("tipo_operacao = 'SAIDA' AND destinatario_id IS NOT NULL")
    drafts = sales.where("status = 'RASCUNHO'").groupBy("destinatario_id").agg(F.max_by(F.struct("id", "uf_origem", "uf_destino"), "id").alias("r"))
    cancelled = sales.where("status = 'CANCELADA'").select(F.col("id").alias("nf_id"), "destinatario_id").join(drafts, "destinatario_id")
    known = products.select(F.col("id").alias("produto_id"), *[F.col(c).alias(f"p_{c}") for c in ("sku", "descricao", "ncm", "cest")])
    sold = price_lines(distinct_lines(items.where("qtd > 0")).join(cancelled, "nf_id"), products).join(known, "produto_id")
    same = F.coalesce(F.col("r.uf_origem") == F.col("r.uf_destino"), F.lit(False))
    values = {c: F.col(f"p_{c}") for c in ("sku", "descricao", "ncm", "cest")} | {
        "v_unit": F.col("v_unit_efetivo"), "cfop": F.when(same, "5102").otherwise("6102"), "nf_id": F.col("r.id"), "origem_nf_id": F.col("nf_id"),
    }
    added = materialize(sold.select(*[values.get(c, F.col(c)).alias(c) for c in (*items.columns, "origem_nf_id")]), "refaturadas")
    own = distinct_lines(items.join(added.select("nf_id").distinct(), "nf_id")).select(*items.columns)
    every = own.withColumn("origem_nf_id", F.lit(None).cast("bigint")).unionByName(added)
    order = Window.partitionBy("nf_id").orderBy(F.col("origem_nf_id").asc_nulls_first(), "item")
    return every.withColumn("item_novo", F.row_number().over(order).cast("int"))
