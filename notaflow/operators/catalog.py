"""Product catalog: validation, code normalisation, SKU numbering, imports and search.

Catalog changes return new DataFrames (write them as a new snapshot); nothing
is edited in place. Order-dependent steps of an import (SKU numbering, last
row wins) are expressed with windows over the batch's file order, never with
a loop on the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.codes import gtin_valid, normalize_code, strip_float_suffix
from notaflow.functions.numbers import MONEY, number_text_missing, parse_stripped_number, strip_number_text
from notaflow.functions.text import digits_only, is_blank, trim_all
from notaflow.operators.ordering import range_bounds, range_index, ranked_by_value_and_id, ranked_running_total
from notaflow.session import materialize

# Words read as true in an import's active column (any case).
TRUE_WORDS = ("1", "true", "t", "sim", "s", "yes", "y")

# File-order ranges for SKU numbering: at most this many rows per range, and at most this many ranges.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096

# Defaults of an imported catalog row.
IMPORT_DEFAULTS = {"unidade": "UN", "origem": "0 - Nacional", "pis": "01", "cofins": "01", "ipi": "50"}


def sku_key(c: Column | str) -> Column:
    """SKUs compare trimmed and upper-cased; blank is no SKU."""
    k = F.upper(trim_all(c))
    return F.when(k != "", k)


def product_errors(categoria: Column, descricao: Column, unidade: Column, estoque_ok: Column, preco: Column, ncm: Column, ean: Column) -> Column:
    """Ordered error codes of a catalog product."""
    ean_clean = strip_float_suffix(ean)
    checks = [
        (is_blank(categoria), "categoria"),
        (is_blank(descricao), "descricao"),
        (is_blank(unidade), "unidade"),
        (~estoque_ok, "estoque"),
        (preco.isNull() | (preco < 0), "preco"),
        (~F.coalesce(trim_all(ncm).rlike("^[0-9]{8}$"), F.lit(False)), "ncm"),
        (~is_blank(ean) & ~gtin_valid(ean_clean), "ean"),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in checks]))


def product_warnings(ean: Column, cfop: Column) -> Column:
    checks = [
        (is_blank(ean), "sem_ean"),
        (~is_blank(cfop) & ~F.coalesce(trim_all(cfop).rlike("^[0-9]{4}$"), F.lit(False)), "cfop"),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks]))


def validate_catalog(products: DataFrame, check_cest: bool = False) -> DataFrame:
    """Errors and warnings of every catalog product.

    With ``check_cest``, a CEST whose digits aren't seven is an error, and a missing one a warning.
    """
    errors = product_errors(
        F.col("categoria"), F.col("descricao"), F.col("unidade"),
        F.coalesce(F.col("estoque") >= 0, F.lit(False)), F.col("preco_venda"), F.col("ncm"), F.col("ean"),
    )
    warnings = product_warnings(F.col("ean"), F.col("cfop"))
    if check_cest:
        digits = F.length(F.coalesce(digits_only("cest"), F.lit("")))
        errors = F.concat(errors, F.when(digits.isin(0, 7), F.array().cast("array<string>")).otherwise(F.array(F.lit("cest"))))
        warnings = F.concat(warnings, F.when(digits > 0, F.array().cast("array<string>")).otherwise(F.array(F.lit("sem_cest"))))
    return products.select("id", errors.alias("erros"), warnings.alias("avisos"), (F.size(errors) == 0).alias("valido"))


def issue_counts(products: DataFrame) -> DataFrame:
    """One row of problem counts; their sum counts issues, not products."""
    v = validate_catalog(products).join(products.select("id", "cst_csosn", "preco_venda", "ativo"), "id")
    agg = v.agg(
        F.count_if(F.array_contains("erros", "ncm")).alias("ncm_invalido"),
        F.count_if(F.array_contains("erros", "ean")).alias("gtin_invalido"),
        F.count_if(F.array_contains("avisos", "cfop")).alias("cfop_invalido"),
        F.count_if(is_blank("cst_csosn")).alias("sem_cst"),
        F.count_if(F.col("preco_venda").isNull() | (F.col("preco_venda") <= 0)).alias("preco_nao_positivo"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("ativo"), F.lit(False))).alias("ativos"),
    )
    parts = ["ncm_invalido", "gtin_invalido", "cfop_invalido", "sem_cst", "preco_nao_positivo"]
    problems = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    return agg.select(*parts, problems.alias("problemas"), "total", "ativos", (F.col("total") - F.col("ativos")).alias("inativos"))


def normalize_fiscal_codes(products: DataFrame) -> DataFrame:
    """NCM padded to 8, CEST to 7, EAN digits only (no padding); never truncated."""
    ean = F.when(F.col("ean").isNull(), F.lit(None).cast("string")).otherwise(strip_float_suffix("ean"))
    return products.select(
        "id",
        normalize_code("ncm", 8, blank_as_null=False).alias("ncm"),
        normalize_code("cest", 7, blank_as_null=False).alias("cest"),
        normalize_code(ean, None, blank_as_null=False).alias("ean"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and NULL share of every column, worst first (one aggregate)."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = counts.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("coluna"), F.lit(f.dataType.simpleString()).alias("tipo"), F.col(f"n{i}").alias("nulos"))
        for i, f in enumerate(fields)
    ])).alias("c")).select("c.*", "__rows")
    share = F.when(F.col("__rows") > 0, F.col("nulos") / F.col("__rows")).otherwise(F.lit(0.0))
    # One row per column: the window runs over a bounded list.
    rank = F.row_number().over(Window.orderBy(F.col("nulos").desc(), F.col("coluna").asc()))
    return rows.select("coluna", "tipo", "nulos", share.alias("share"), rank.cast("int").alias("posicao"))


def low_stock(products: DataFrame, threshold: int = 5) -> DataFrame:
    """Active products with stock at or below ``threshold``, lowest first."""
    low = products.filter(F.coalesce(F.col("ativo"), F.lit(False)) & (F.col("estoque") <= threshold)).select("id", "sku", "estoque")
    ranked = ranked_by_value_and_id(low, "estoque", descending=False)
    return ranked.select(F.col("posicao").cast("bigint"), "id", "sku", "estoque")


def inventory_value(products: DataFrame) -> DataFrame:
    active = F.coalesce(F.col("ativo"), F.lit(False))
    value = F.when(active, F.coalesce(F.col("preco_venda"), F.lit(0).cast(MONEY)) * F.col("estoque").cast("decimal(20,0)"))
    return products.agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count_if(active).alias("ativos"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("valor"),
    )


def sku_prefix(categoria: Column) -> Column:
    """Up to 6 ASCII letters and digits of the upper-cased category ('Áudio' gives UDIO)."""
    return F.substring(F.regexp_replace(F.upper(trim_all(categoria)), "[^A-Z0-9]", ""), 1, 6)


_SKU_PATTERN = r"^([A-Z0-9]+)-([0-9]+)$"


def _sku_parts(key: Column) -> tuple[Column, Column]:
    prefix = F.regexp_extract(key, _SKU_PATTERN, 1)
    number = F.when(key.rlike(_SKU_PATTERN), F.regexp_extract(key, _SKU_PATTERN, 2).try_cast("decimal(38,0)"))
    return F.when(prefix != "", prefix), number


def format_sku(prefix: Column, number: Column) -> Column:
    digits = number.cast("decimal(38,0)").cast("string")
    padded = F.when(F.length(digits) >= 6, digits).otherwise(F.lpad(digits, 6, "0"))
    return F.concat(prefix, F.lit("-"), padded)


def _numbering_scans(events: DataFrame) -> DataFrame:
    """``__g`` (blank rows so far) and ``__run`` (running max of explicit number - g), per prefix."""
    w = Window.partitionBy("__prefix").orderBy("linha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_g = events.withColumn("__g", F.sum(F.col("__blank").cast("int")).over(w))
    return with_g.withColumn("__run", F.max(F.when(~F.col("__blank"), F.col("__num") - F.col("__g"))).over(w))


def _numbering_scans_by_range(events: DataFrame, chunks: int) -> DataFrame:
    """The same scans with the file order cut into ranges, for a prefix too large for one task.

    Inside a range the scans run from zero; the blank count of earlier
    ranges (G0) and the best earlier value of (explicit number - g) (M0)
    come from one row per (prefix, range). Then g = G0 + local g and
    run = max(M0, local run - G0).
    """
    bounds = range_bounds(events, "linha", chunks)
    ranged = events.withColumn("__c", range_index(F.col("linha").cast("double"), bounds))
    local = Window.partitionBy("__prefix", "__c").orderBy("linha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("__gl", F.sum(F.col("__blank").cast("int")).over(local))
    ranged = ranged.withColumn("__xl", F.max(F.when(~F.col("__blank"), F.col("__num") - F.col("__gl"))).over(local))
    per = ranged.groupBy("__prefix", "__c").agg(
        F.sum(F.col("__blank").cast("int")).alias("__b"), F.max(F.when(~F.col("__blank"), F.col("__xl"))).alias("__x")
    )
    before = Window.partitionBy("__prefix").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("__g0", F.coalesce(F.sum("__b").over(before), F.lit(0)))
    per = per.withColumn("__m0", F.max(F.col("__x") - F.col("__g0")).over(before))
    joined = ranged.join(per.select("__prefix", "__c", "__g0", "__m0"), ["__prefix", "__c"])
    return joined.select(
        *events.columns,
        (F.col("__g0") + F.col("__gl")).alias("__g"),
        F.greatest(F.col("__m0"), F.col("__xl") - F.col("__g0")).alias("__run"),
    )


def assign_skus(rows: DataFrame, catalog: DataFrame, chunks: int | None = None) -> DataFrame:
    """SKUs for rows without one, continuing each category prefix's numbering.

    ``rows`` has ``linha``, ``sku`` and ``categoria``. Going through the rows in
    ``linha`` order, a blank SKU gets one more than the highest number seen so
    far for its prefix: catalog numbers, explicit SKUs of earlier rows and
    numbers already generated. With g the running count of blank rows of the
    prefix, that number is g + max(catalog maximum, running maximum of
    (explicit number - g)): two running scans per prefix. When the largest
    prefix group is too big for one task the scans are cut into file-order
    ranges (``chunks``, measured when not given).
    Returns ``linha`` and the generated ``sku`` (NULL for an empty prefix).
    """
    key = sku_key("sku")
    exp_prefix, exp_number = _sku_parts(key)
    events = rows.select(
        "linha",
        key.isNull().alias("__blank"),
        F.when(key.isNull(), sku_prefix(F.col("categoria"))).otherwise(exp_prefix).alias("__prefix"),
        F.when(key.isNotNull(), exp_number).alias("__num"),
    ).filter(F.col("__prefix").isNotNull() & (F.col("__prefix") != ""))
    c_prefix, c_number = _sku_parts(sku_key(catalog["sku"]))
    existing = catalog.select(c_prefix.alias("__prefix"), c_number.alias("__num")).filter(
        F.col("__prefix").isNotNull() & F.col("__num").isNotNull()
    ).groupBy("__prefix").agg(F.max("__num").alias("__max0"))
    if chunks is None and rows.count() <= ROWS_PER_RANGE:
        chunks = 1  # no prefix group can be larger than the whole batch
    if chunks is None:
        # One small aggregate measures the skew: the largest prefix group of the batch.
        hottest, total = events.groupBy("__prefix").count().agg(F.max("count"), F.sum("count")).collect()[0]
        chunks = 1 if (hottest or 0) <= ROWS_PER_RANGE else min(MAX_RANGES, math.ceil(total / ROWS_PER_RANGE))
    scans = _numbering_scans(events) if chunks <= 1 else _numbering_scans_by_range(events, chunks)
    scored = scans.join(existing, "__prefix", "left")
    base = F.greatest(F.coalesce(F.col("__max0"), F.lit(0)), F.coalesce(F.col("__run"), F.lit(0)))
    generated = scored.filter("__blank").select("linha", format_sku(F.col("__prefix"), F.col("__g") + base).alias("sku"))
    blanks = rows.filter(sku_key("sku").isNull()).select("linha")
    return blanks.join(generated, "linha", "left")


def parse_bool_word(c: Column) -> Column:
    return F.coalesce(F.lower(trim_all(c)).isin(*TRUE_WORDS), F.lit(False))


def _money(c: str) -> Column:
    return parse_stripped_number(strip_number_text(c), MONEY)


def _default(c: str) -> Column:
    return F.when(is_blank(c), F.lit(IMPORT_DEFAULTS[c])).otherwise(trim_all(c))


def prepare_import(batch: DataFrame) -> DataFrame:
    """Typed import rows with defaults and their validation errors."""
    stock_text = strip_number_text("estoque_inicial")
    stock_value = parse_stripped_number(stock_text, "decimal(38,4)")
    stock_missing = number_text_missing(stock_text)
    stock = F.when(stock_missing, F.lit(0).cast("decimal(38,4)")).otherwise(stock_value)
    stock_ok = stock.isNotNull() & (stock >= 0) & (stock == F.floor(stock))
    price_missing = number_text_missing(strip_number_text("preco_venda"))
    cost_missing = number_text_missing(strip_number_text("preco_custo"))
    zero = F.lit(0).cast(MONEY)
    typed = batch.select(
        "linha", "sku",
        trim_all("categoria").alias("categoria"), trim_all("descricao").alias("descricao"),
        trim_all("marca").alias("marca"),
        *[_default(c).alias(c) for c in ("unidade", "origem", "pis", "cofins", "ipi")],
        F.when(stock_ok, stock.cast("bigint")).alias("estoque"),
        stock_ok.alias("__stock_ok"),
        F.when(cost_missing, zero).otherwise(_money("preco_custo")).alias("preco_custo"),
        F.when(price_missing, zero).otherwise(_money("preco_venda")).alias("preco_venda"),
        trim_all("ncm").alias("ncm"), trim_all("ean").alias("ean"), trim_all("cest").alias("cest"),
        trim_all("cst_csosn").alias("cst_csosn"), trim_all("cfop").alias("cfop"),
        parse_bool_word(F.col("ativo")).alias("ativo"),
    )
    errors = product_errors(
        F.col("categoria"), F.col("descricao"), F.col("unidade"), F.col("__stock_ok"), F.col("preco_venda"),
        F.col("ncm"), F.col("ean"),
    )
    return typed.withColumn("erros", errors).withColumn("valido", F.size(errors) == 0)


def _decide_import(catalog: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with their key, catalog match and outcome; outcome and SKU of every batch row)."""
    rows = prepare_import(batch)
    valid = rows.filter("valido")
    # The raw batch bounds every prefix group (its count reads only file footers).
    chunks = 1 if batch.count() <= ROWS_PER_RANGE else None
    generated = assign_skus(valid.select("linha", "sku", "categoria"), catalog, chunks)
    keyed = valid.join(generated.withColumnRenamed("sku", "__gen"), "linha", "left").withColumn(
        "__key", F.coalesce(sku_key("sku"), F.col("__gen"))
    )
    existing = catalog.select(sku_key("sku").alias("__key"), F.col("id").alias("__cid"), F.col("created_at").alias("__created"))
    existing = existing.filter(F.col("__key").isNotNull()).groupBy("__key").agg(
        F.max_by(F.struct("__cid", "__created"), "__cid").alias("__c")
    )
    with_cat = keyed.join(existing, "__key", "left")
    first = F.min("linha").over(Window.partitionBy("__key"))
    with_cat = with_cat.withColumn("__first", first)
    outcome = F.when(F.col("__key").isNull(), F.lit("invalid")).when(
        F.col("__c").isNull() & (F.col("linha") == F.col("__first")), F.lit("inserted")
    ).otherwise(F.lit("updated"))
    # Outcomes, the new catalog and its ids all follow from these rows.
    decided = materialize(with_cat.withColumn("outcome", outcome), "decididas")
    outcomes = rows.select("linha").join(decided.select("linha", "outcome", F.when(F.col("outcome") != "invalid", F.col("__key")).alias("sku")), "linha", "left").select(
        "linha", F.coalesce(F.col("outcome"), F.lit("invalid")).alias("outcome"), "sku"
    )
    return decided, outcomes


def import_outcomes(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Outcome (inserted, updated, invalid) and final SKU of every import row, in file order rules."""
    return _decide_import(catalog, batch)[1]


def import_catalog(catalog: DataFrame, batch: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Upsert import rows into the catalog by SKU, in file order.

    Returns (outcomes, new catalog). Invalid rows take no SKU or number. A
    valid row updates the catalog product with its SKU (keeping id and
    created_at) or inserts one; the last valid row per SKU wins and ids of
    new products follow the highest id in order of first appearance.
    """
    decided, outcomes = _decide_import(catalog, batch)
    winners = decided.filter(F.col("__key").isNotNull()).groupBy("__key").agg(
        F.max_by(F.struct(*[c for c in decided.columns if c not in ("__key",)]), "linha").alias("w"),
        F.min("linha").alias("__first_linha"),
    ).select("__key", "__first_linha", "w.*")
    max_id = catalog.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    fresh = winners.filter(F.col("__c").isNull())
    numbered = ranked_running_total(fresh.select("__key", "__first_linha"), "__first_linha", False, [], rank_name="__n")
    new_ids = numbered.select("__key", (F.col("__n") + F.lit(max_id)).cast("bigint").alias("__new_id"))
    winners = winners.join(new_ids, "__key", "left")
    ts = F.lit(as_of).cast("timestamp_ntz")
    changed = winners.select(
        F.coalesce(F.col("__c.__cid"), F.col("__new_id")).alias("id"),
        F.col("__key").alias("sku"), "descricao", "categoria", "marca", "unidade", "ncm", "ean", "cest",
        "cst_csosn", "cfop", "preco_custo", "preco_venda", "ativo", F.col("estoque"),
        F.coalesce(F.col("__c.__created"), ts).alias("created_at"), ts.alias("updated_at"),
    )
    untouched = catalog.join(changed.select("id"), "id", "left_anti")
    # What an import row does not carry stays as it was.
    rest = [c for c in catalog.columns if c not in changed.columns]
    new_catalog = untouched.unionByName(changed.join(catalog.select("id", *rest), "id", "left").select(*catalog.columns))
    return outcomes, new_catalog


def import_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
        F.count(F.lit(1)).alias("rows"),
    )


UPSERT_COLUMNS = ("id", "sku", "descricao", "ncm", "cest", "preco_venda", "flag_importado", "ativo", "linha")


def upsert_by_sku(products: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert or update invoicing products by upper-cased SKU; returns (products, counts).

    A row with a non-blank price that does not parse is rejected. Per SKU the
    last accepted row wins; it updates the product with that SKU (highest id
    when several) keeping id and the active flag, or inserts a new active
    product with the next id, in file order.
    """
    key = sku_key("sku")
    price_text = strip_number_text("preco_venda")
    price_missing = number_text_missing(price_text)
    price = parse_stripped_number(price_text, MONEY)
    rows = batch.filter(key.isNotNull()).select(
        "linha", key.alias("__key"),
        (~price_missing & price.isNull()).alias("__rejected"),
        trim_all("descricao").alias("descricao"),
        normalize_code("ncm", 8, blank_as_null=False).alias("ncm"),
        normalize_code("cest", 7, blank_as_null=False).alias("cest"),
        F.when(price_missing, F.lit(0).cast(MONEY)).otherwise(price).alias("preco_venda"),
        F.coalesce(trim_all("origem").startswith("1"), F.lit(False)).alias("flag_importado"),
    )
    accepted = rows.filter(~F.col("__rejected"))
    last = accepted.groupBy("__key").agg(F.max_by(F.struct("linha", "descricao", "ncm", "cest", "preco_venda", "flag_importado"), "linha").alias("w")).select("__key", "w.*")
    targets = products.select(sku_key("sku").alias("__key"), "id").filter(F.col("__key").isNotNull()).groupBy("__key").agg(F.max("id").alias("__tid"))
    matched = last.join(targets, "__key", "left")
    updates = matched.filter(F.col("__tid").isNotNull())
    inserts = matched.filter(F.col("__tid").isNull())
    max_id = products.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    inserted = ranked_running_total(inserts, "linha", False, [], rank_name="__n").select(
        (F.col("__n") + F.lit(max_id)).cast("bigint").alias("id"), F.col("__key").alias("sku"), "descricao", "ncm", "cest",
        "preco_venda", "flag_importado", F.lit(True).alias("ativo"), "linha",
    )
    base = products.select("id", "sku", "descricao", "ncm", "cest", F.col("preco_venda").cast(MONEY), "flag_importado", "ativo")
    upd = updates.select(F.col("__tid").alias("id"), "linha", F.col("descricao").alias("u_desc"), F.col("ncm").alias("u_ncm"),
                         F.col("cest").alias("u_cest"), F.col("preco_venda").alias("u_preco"), F.col("flag_importado").alias("u_imp"))
    merged = base.join(upd, "id", "left")
    hit = F.col("linha").isNotNull()
    current = merged.select(
        "id", "sku",
        F.when(hit, F.col("u_desc")).otherwise(F.col("descricao")).alias("descricao"),
        F.when(hit, F.col("u_ncm")).otherwise(F.col("ncm")).alias("ncm"),
        F.when(hit, F.col("u_cest")).otherwise(F.col("cest")).alias("cest"),
        F.when(hit, F.col("u_preco")).otherwise(F.col("preco_venda")).alias("preco_venda"),
        F.when(hit, F.col("u_imp")).otherwise(F.col("flag_importado")).alias("flag_importado"),
        "ativo", "linha",
    )
    result = current.unionByName(inserted)
    outcomes = rows.filter("__rejected").select(F.lit("rejected").alias("resultado")).unionByName(
        matched.select(F.when(F.col("__tid").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("resultado"))
    )
    counts = outcomes.groupBy("resultado").agg(F.count(F.lit(1)).alias("linhas"))
    return result, counts


def majority_toggle(products: DataFrame, selected: Column, as_of: dt.datetime) -> DataFrame:
    """All selected products deactivated if at least half are active, else all activated."""
    chosen = products.filter(F.coalesce(selected, F.lit(False)))
    stats = chosen.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("ativo"), F.lit(False))).alias("a")).collect()[0]
    deactivate = stats["n"] > 0 and stats["a"] * 2 >= stats["n"]
    if deactivate:
        return chosen.select("id", F.lit(False).alias("ativo"), F.lit(as_of).cast("timestamp_ntz").alias("inativado_at"))
    return chosen.select("id", F.lit(True).alias("ativo"), F.lit(None).cast("timestamp_ntz").alias("inativado_at"))


def flip_flags(products: DataFrame, keys: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The products whose ``id`` is in ``keys``, each with its active flag turned round.

    A NULL flag counts as inactive. ``inativado_at`` is set where the flag goes
    off and cleared where it goes on. Repeated and unknown keys change nothing.
    """
    on = ~F.coalesce(F.col("ativo"), F.lit(False))
    since = F.when(~on, F.lit(as_of).cast("timestamp_ntz"))
    return products.join(keys.select("id"), "id", "left_semi").select("id", on.alias("ativo"), since.alias("inativado_at"))


def flags_against_use(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Ids of active products that never moved and of inactive ones that did."""
    moved = movements.select(F.col("product_id").alias("id"), F.lit(True).alias("__moved")).distinct()
    active = F.coalesce(F.col("ativo"), F.lit(False))
    return products.join(moved, "id", "left").where(active != F.coalesce("__moved", F.lit(False))).select("id")


def apply_toggle(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Catalog with the toggled flags applied."""
    c = changes.select("id", F.col("ativo").alias("__a"), F.col("inativado_at").alias("__i"), F.lit(True).alias("__hit"))
    joined = products.join(c, "id", "left")
    return joined.withColumn("ativo", F.when(F.col("__hit"), F.col("__a")).otherwise(F.col("ativo"))).withColumn(
        "inativado_at", F.when(F.col("__hit"), F.col("__i")).otherwise(F.col("inativado_at"))
    ).drop("__a", "__i", "__hit")


def delete_inactive(products: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove inactive products (NULL is kept) and their movements.

    Returns (report of deleted products with their removed movement rows,
    remaining products, remaining movements).
    """
    deleted = products.filter(F.col("ativo") == F.lit(False)).select("id")
    per = movements.groupBy("product_id").agg(F.count(F.lit(1)).alias("movimentos"))
    report = deleted.join(per, deleted["id"] == per["product_id"], "left").select(
        "id", F.coalesce(F.col("movimentos"), F.lit(0)).cast("bigint").alias("movimentos")
    )
    kept_products = products.join(deleted, "id", "left_anti")
    kept_movements = movements.join(deleted.withColumnRenamed("id", "product_id"), "product_id", "left_anti")
    return report, kept_products, kept_movements


# Field criteria of a search, and the text fields a free term runs over.
SEARCH_TEXT_FIELDS = ("id", "sku", "descricao", "ncm", "ean", "marca", "categoria")


def search_products(products: DataFrame, searches: list[dict], k: int = 20) -> DataFrame:
    """Score products against structured searches; best ``k`` per search.

    Each search is a dict of field criteria (text fields: 60 equal, 55 prefix,
    35 substring), optional ``ativo`` (adds 20 when it matches) and optional
    ``termo`` (substring of the joined text fields, adds 12). All criteria
    must match. One pass scores every search; a per-search top-k keeps the
    window small.
    """
    text = F.lower(F.concat_ws(" ", *[F.col(c).cast("string") for c in SEARCH_TEXT_FIELDS]))
    scored = []
    for i, search in enumerate(searches, start=1):
        ok = F.lit(True)
        score = F.lit(0)
        for field, value in search.items():
            if field == "ativo":
                m = F.coalesce(F.col("ativo") == F.lit(bool(value)), F.lit(False))
                ok, score = ok & m, score + F.when(m, 20).otherwise(0)
            elif field == "termo":
                m = F.coalesce(F.instr(text, str(value).strip().lower()) > 0, F.lit(False))
                ok, score = ok & m, score + F.when(m, 12).otherwise(0)
            else:
                v = str(value).strip().lower()
                f = F.lower(trim_all(F.col(field)))
                pts = F.when(f == v, 60).when(f.startswith(v), 55).when(F.instr(f, v) > 0, 35)
                ok, score = ok & pts.isNotNull(), score + F.coalesce(pts, F.lit(0))
        scored.append(F.when(ok, F.struct(F.lit(i).alias("busca"), score.alias("score"))))
    hits = products.select("id", F.explode(F.array_compact(F.array(*scored))).alias("h")).select("h.busca", "id", "h.score")
    w = Window.partitionBy("busca").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = hits.withColumn("posicao", F.row_number().over(w).cast("int")).filter(F.col("posicao") <= k)
    return ranked.select("busca", "posicao", "id", F.col("score").cast("int"))


# Points of a code search: the whole code, its start, a part of it.
CODE_POINTS = {"id": (100, 60, 40), "cfop": (100, 60, 40), "ncm": (90, 60, 40), "ean": (90, 60, 40), "sku": (80, 55, 35)}
FREE_CODE_POINTS = 25


def search_codes(products: DataFrame, searches: list[dict[str, str]]) -> DataFrame:
    """All products that match structured code searches, ranked by score, then id.

    A search names codes by field (``codigo``: anywhere in the digits of the
    text fields strung together); all of them must match. Fields compare
    digits only, SKUs trimmed and lower-cased.
    """
    def text(field: str) -> Column:
        return F.coalesce(F.col(field).cast("string"), F.lit(""))

    def points(field: str, code: str) -> Column:
        if field == "codigo":
            return F.when(F.contains(digits_only(F.concat(*map(text, SEARCH_TEXT_FIELDS))), F.lit(code)), FREE_CODE_POINTS)
        whole, start, part = CODE_POINTS[field]
        value = F.lower(trim_all(text(field))) if field == "sku" else digits_only(text(field))
        return F.when(value == code, whole).when(value.startswith(code), start).when(value.contains(code), part)

    # A sum with a NULL is NULL: one code that doesn't match rules the product out.
    scores = [sum((points(f, c) for f, c in search.items()), F.lit(0)) for search in searches]
    hits = products.select("id", F.posexplode(F.array(*scores)).alias("busca", "score")).filter("score IS NOT NULL")
    ranked = ranked_by_value_and_id(hits, "score", descending=True, within=["busca"])
    return ranked.select((F.col("busca") + 1).alias("busca"), "posicao", "id", "score")


def registration_errors(people: DataFrame, products: DataFrame) -> DataFrame:
    """The first registration rule that each supplier and each product breaks; NULL if none."""
    def value(field: str) -> Column:
        return F.coalesce(trim_all(field), F.lit(""))

    def bad_digits(field: str, *lengths: int) -> Column:
        return (value(field) != "") & ~(value(field).rlike("^[0-9]+$") & F.length(value(field)).isin(*lengths))

    name, goods, service = value("nome") == "", value("tipo") == "Bem", value("tipo") == "Serviço"
    suppliers = people.filter(F.upper(value("tipo")) == "F").select(
        F.lit("fornecedor").alias("cadastro"), "id", F.when(name, "nome").when(bad_digits("documento", 14), "cnpj").alias("erro")
    )
    wrong_check = (F.length(value("ean")) == 13) & ~gtin_valid(value("ean"))
    error = (
        F.when(value("descricao") == "", "descricao")
        .when(value("categoria") == "", "categoria")
        .when(~(goods | service), "tipo")
        .when((goods & (value("ncm") == "")) | bad_digits("ncm", 8), "ncm")
        .when((service & (value("nbs") == "")) | bad_digits("nbs", 9), "nbs")
        .when(bad_digits("ean", 8, 12, 13, 14) | wrong_check, "ean")
    )
    return suppliers.unionByName(products.select(F.lit("produto").alias("cadastro"), "id", error.alias("erro")))


#: Product columns that a search can be narrowed by.
FACETS = ("tipo", "categoria", "marca")


def text_matches(text: str) -> Column:
    """Whether a product's fields, joined by single spaces, hold ``text`` in any case; a match can span fields."""
    fields = ("sku", "descricao", "categoria", "marca", "ncm", "ean", "fornecedor")
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]))
    return F.instr(joined, text.lower()) > 0


def facet_search(products: DataFrame, text: str, active: bool | None = True, kind: str | None = "Bem") -> DataFrame:
    """Facet filters plus free text over fields joined by single spaces (spans fields)."""
    cond = text_matches(text)
    if active is not None:
        cond = cond & F.coalesce(F.col("ativo") == F.lit(active), F.lit(False))
    if kind is not None:
        cond = cond & F.coalesce(F.col("tipo") == F.lit(kind), F.lit(False))
    return products.filter(cond).select("id")


def facet_counts(products: DataFrame, text: str, chosen: dict[str, list[str]], facets: tuple[str, ...] = FACETS) -> DataFrame:
    """How many products each value of each facet would show, beside those chosen in the other facets.

    ``chosen`` maps facets to the values ticked in them; a facet without ticks
    lets everything pass. A facet's own ticks don't narrow its counts, so that
    a user sees what another tick would add. Values compare trimmed; blank ones
    are counted as ``''``. All facets are counted in one pass, with one row per
    value leaving each task. Returns ``faceta``, ``valor``, ``produtos`` and ``escolhido``.
    """
    value = {f: F.coalesce(trim_all(F.col(f)), F.lit("")) for f in facets}
    ticked = {f: value[f].isin(*chosen[f]) if chosen.get(f) else F.lit(True) for f in facets}
    shown = []
    for f in facets:
        others = F.lit(True)
        for other in facets:
            others = others if other == f else others & ticked[other]
        shown.append(F.when(others, F.struct(F.lit(f).alias("faceta"), value[f].alias("valor"), F.lit(bool(chosen.get(f))).alias("__any"), ticked[f].alias("__on"))))
    found = products.where(text_matches(text)).select(F.explode(F.array_compact(F.array(*shown))).alias("s"))
    counts = found.groupBy("s.faceta", "s.valor").agg(F.count(F.lit(1)).alias("produtos"), F.bool_and(F.col("s.__any") & F.col("s.__on")).alias("escolhido"))
    return counts.select("faceta", "valor", "produtos", "escolhido")


def reconcile_skus(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct SKUs of both tables with membership flags (union, intersection, differences)."""
    a = catalog.select(sku_key("sku").alias("sku")).filter(F.col("sku").isNotNull()).distinct().withColumn("no_catalogo", F.lit(True))
    b = batch.select(sku_key("sku").alias("sku")).filter(F.col("sku").isNotNull()).distinct().withColumn("no_lote", F.lit(True))
    return a.join(b, "sku", "full").select(
        "sku", F.coalesce("no_catalogo", F.lit(False)).alias("no_catalogo"), F.coalesce("no_lote", F.lit(False)).alias("no_lote")
    )


def import_new_products(catalog: DataFrame, batch: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Insert only products that the catalog doesn't have: (outcome and SKU of every row, new catalog).

    Rows are decided in file order: a row without category or description is
    ``invalid``; one whose SKU a product or an inserted row has is ``skipped``;
    one that breaks another rule is ``invalid``; the others are ``inserted``,
    with the next number of their category where they have no SKU.
    """
    cest_digits = F.length(digits_only(F.coalesce("cest", F.lit(""))))
    named = (F.col("categoria") != "") & (F.col("descricao") != "")
    rows = prepare_import(batch).withColumns({
        "nomeado": F.coalesce(named, F.lit(False)), "valido": F.col("valido") & cest_digits.isin(0, 7),
    })
    rows = rows.join(batch.select("linha", "arquivo"), "linha")
    generated = assign_skus(rows.where("valido").select("linha", "sku", "categoria"), catalog)
    keyed = rows.join(generated.withColumnRenamed("sku", "__gen"), "linha", "left").withColumn("__key", F.coalesce(sku_key("sku"), F.col("__gen")))
    keyed = materialize(keyed, "novos")
    # The first valid row of each SKU; copies of a hot SKU meet as partial minima.
    first = keyed.where("valido AND __key IS NOT NULL").groupBy("__key").agg(F.min("linha").alias("__first"))
    existing = catalog.select(sku_key("sku").alias("__key")).where("__key IS NOT NULL").distinct().withColumn("__there", F.lit(True))
    decided = keyed.join(first, "__key", "left").join(existing, "__key", "left")
    outcome = (
        F.when(~F.col("nomeado"), "invalid").when(F.col("__there") | (F.col("__first") < F.col("linha")), "skipped")
        .when(~F.col("valido"), "invalid").otherwise("inserted")
    )
    decided = materialize(decided.withColumn("outcome", outcome), "decididas")
    max_id = catalog.agg(F.max("id")).first()[0] or 0
    ranked = ranked_running_total(decided.where("outcome = 'inserted'"), "linha", False, [], rank_name="__n")
    now = F.lit(as_of).cast("timestamp_ntz")
    values = {"id": F.col("__n") + F.lit(max_id), "sku": F.coalesce("__key", F.lit("")), "created_at": now, "updated_at": now}
    new = ranked.select(*[
        (values[f.name] if f.name in values else F.col(f.name) if f.name in ranked.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in catalog.schema.fields
    ])
    return decided.select("linha", "arquivo", "outcome", F.when(F.col("outcome") != "invalid", F.col("__key")).alias("sku")), catalog.unionByName(new)


def delete_inactive_suppliers(people: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete inactive suppliers: (their products, people without them, products with new links).

    A product belongs to the suppliers of its trimmed supplier name, and keeps
    the name while one of them stays. The report has ``id``, ``fornecedor``
    and ``restantes`` (suppliers of that name that stay).
    """
    supplier = F.coalesce(F.upper(trim_all("tipo")) == "F", F.lit(False))
    gone = supplier & ~F.coalesce("ativo", F.lit(True))
    named = people.where(supplier).select(trim_all("nome").alias("__nome"), gone.alias("sai")).where("__nome <> ''")
    names = named.groupBy("__nome").agg(F.count_if(~F.col("sai")).alias("restantes"), F.count_if("sai").alias("saem")).where("saem > 0")
    linked = products.join(names, trim_all("fornecedor") == F.col("__nome"), "left")
    link = F.when(F.coalesce(F.col("restantes") > 0, F.lit(True)), F.col("fornecedor"))
    linked = linked.withColumn("fornecedor", link)
    return linked.where("saem > 0").select("id", "fornecedor", "restantes"), people.where(~gone), linked.select(*products.columns)
