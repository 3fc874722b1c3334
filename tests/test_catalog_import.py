"""Catalog imports against plain row-by-row models of the same rules.

The distributed jobs turn file-order rules (SKU numbering, insert-or-update,
last row wins) into windows and aggregates; the models walk the batch one
row at a time with a dictionary, the way the rules are stated.
"""

from __future__ import annotations

import re

import pytest

from notaflow.operators import catalog as cat
from notaflow.plans import catalog as catalog_plans

SKU = re.compile(r"^([A-Z0-9]+)-([0-9]+)$")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def _key(s):
    k = (s or "").strip().upper()
    return k or None


def _prefix(categoria):
    return re.sub(r"[^A-Z0-9]", "", (categoria or "").strip().upper())[:6]


def _bulk_import_model(catalog_skus, rows):
    """Outcome and final SKU per batch row, walking the valid rows in file order."""
    highest = {}
    for s in catalog_skus:
        m = SKU.match(_key(s) or "")
        if m:
            highest[m.group(1)] = max(highest.get(m.group(1), 0), int(m.group(2)))
    in_catalog = {_key(s) for s in catalog_skus if _key(s)}
    out = {}
    for r in sorted(rows, key=lambda r: r["linha"]):
        if not r["valido"]:
            out[r["linha"]] = ("invalid", None)
            continue
        key = _key(r["sku"])
        if key is None:
            prefix = _prefix(r["categoria"])
            if not prefix:
                out[r["linha"]] = ("invalid", None)
                continue
            n = highest.get(prefix, 0) + 1
            highest[prefix] = n
            key = f"{prefix}-{n:06d}"
        else:
            m = SKU.match(key)
            if m:
                highest[m.group(1)] = max(highest.get(m.group(1), 0), int(m.group(2)))
        out[r["linha"]] = ("updated" if key in in_catalog else "inserted", key)
        in_catalog.add(key)
    return out


def test_bulk_import_matches_row_by_row_model(spark, folder):
    products = spark.read.parquet(f"{folder}/produtos.parquet")
    batch = spark.read.parquet(f"{folder}/produtos_lote.parquet")
    rows = [r.asDict() for r in cat.prepare_import(batch).select("linha", "sku", "categoria", "valido").collect()]
    expected = _bulk_import_model([r["sku"] for r in products.select("sku").collect()], rows)
    got = {r["linha"]: (r["outcome"], r["sku"]) for r in catalog_plans.catalog_bulk_import(spark, folder).collect()}
    assert got == expected


def _upsert_model(products, batch):
    """The resulting product table of an upsert by SKU, as {id: (sku, descricao, preco_venda, ativo, linha)}."""
    table = {p["id"]: [p["sku"], p["descricao"], p["preco_venda"], p["ativo"], None] for p in products}
    by_key = {}
    for pid in sorted(table):
        k = _key(table[pid][0])
        if k:
            by_key[k] = max(by_key.get(k, pid), pid)
    next_id = max(table, default=0)
    accepted = [b for b in batch if _key(b["sku"]) and not b["__rejected"]]
    last = {}
    for b in sorted(accepted, key=lambda b: b["linha"]):
        last[_key(b["sku"])] = b
    for b in sorted(last.values(), key=lambda b: b["linha"]):
        k = _key(b["sku"])
        if k in by_key:
            row = table[by_key[k]]
            row[1], row[2], row[4] = b["descricao"], b["preco_venda"], b["linha"]
        else:
            next_id += 1
            table[next_id] = [k, b["descricao"], b["preco_venda"], True, b["linha"]]
    return {i: tuple(v) for i, v in table.items()}


def test_upsert_by_sku_matches_row_by_row_model(spark, folder):
    from pyspark.sql import functions as F

    from notaflow.functions.numbers import MONEY, number_text_missing, parse_stripped_number, strip_number_text
    from notaflow.functions.text import trim_all

    products = spark.read.parquet(f"{folder}/produtos.parquet")
    batch = spark.read.parquet(f"{folder}/produtos_lote.parquet")
    text = strip_number_text("preco_venda")
    price = parse_stripped_number(text, MONEY)
    typed = batch.select(
        "linha", "sku", trim_all("descricao").alias("descricao"),
        F.when(number_text_missing(text), F.lit(0).cast(MONEY)).otherwise(price).alias("preco_venda"),
        (~number_text_missing(text) & price.isNull()).alias("__rejected"),
    )
    expected = _upsert_model(
        [r.asDict() for r in products.select("id", "sku", "descricao", F.col("preco_venda").cast(MONEY), "ativo").collect()],
        [r.asDict() for r in typed.collect()],
    )
    result = catalog_plans.catalog_upsert_by_sku(spark, folder)
    got = {r["id"]: (r["sku"], r["descricao"], r["preco_venda"], r["ativo"], r["linha"]) for r in result.collect()}
    assert got == expected


def test_generated_skus_continue_each_prefix(spark):
    # Made-up catalog and batch for the test: highest AUDIO number is 3.
    catalog = spark.createDataFrame([(1, "AUDIO-000003"), (2, "audio-000001 ")], "id long, sku string")
    rows = spark.createDataFrame(
        [(1, "", "Áudio"), (2, "AUDIO-10", "x"), (3, " ", "Audio"), (4, "AUDIO-000005", "x"), (5, None, "audio"),
         (6, "", "ÁÉÍ"), (7, "", "Cabo USB Longo")],
        "linha long, sku string, categoria string",
    )
    for chunks in (None, 1, 2, 3, 7):
        got = {r["linha"]: r["sku"] for r in cat.assign_skus(rows, catalog, chunks).collect()}
        assert got == {1: "UDIO-000001", 3: "AUDIO-000011", 5: "AUDIO-000012", 6: None, 7: "CABOUS-000001"}


def test_sku_numbering_by_ranges_equals_one_pass(spark, folder):
    products = spark.read.parquet(f"{folder}/produtos.parquet")
    batch = spark.read.parquet(f"{folder}/produtos_lote.parquet").select("linha", "sku", "categoria")
    one_pass = sorted(tuple(r) for r in cat.assign_skus(batch, products, 1).collect())
    assert sorted(tuple(r) for r in cat.assign_skus(batch, products, 9).collect()) == one_pass
