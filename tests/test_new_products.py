"""Import of new products against a row-by-row model, on the small table copy full of odd rows."""

import re
from collections import Counter

from notaflow.operators import catalog as cat
from notaflow.plans.catalog import RUN_TIMESTAMP
from notaflow.sources.tables import read_table


def decided_one_by_one(products, batch, valid):
    """Outcome and SKU of every row, taken in file order."""
    parts = lambda sku: re.fullmatch(r"([A-Z0-9]+)-([0-9]+)", sku)
    known, highest = {p.strip().upper() for p in products if p and p.strip()}, Counter()
    for sku in known:
        if m := parts(sku):
            highest[m[1]] = max(highest[m[1]], int(m[2]))
    outcomes = {}
    for row in sorted(batch, key=lambda r: r["linha"]):
        sku = (row["sku"] or "").strip().upper()
        if not (row["categoria"] or "").strip() or not (row["descricao"] or "").strip():
            outcomes[row["linha"]] = ("invalid", None)
        elif sku and sku in known:
            outcomes[row["linha"]] = ("skipped", sku)
        elif not valid[row["linha"]] or len(re.sub("[^0-9]", "", row["cest"] or "")) not in (0, 7):
            outcomes[row["linha"]] = ("invalid", None)
        else:
            prefix = re.sub("[^A-Z0-9]", "", row["categoria"].strip().upper())[:6]
            if not sku and prefix:
                sku = f"{prefix}-{highest[prefix] + 1:06}"
            if m := parts(sku):
                highest[m[1]] = max(highest[m[1]], int(m[2]))
            known.add(sku)
            known.discard("")
            outcomes[row["linha"]] = ("inserted", sku or None)
    return outcomes


def test_only_new_products_are_inserted(spark, data_root):
    folder = f"{data_root.rstrip('/')}/odd"
    products, batch = read_table(spark, folder, "produtos"), read_table(spark, folder, "produtos_lote")
    outcomes, catalog = cat.import_new_products(products, batch, RUN_TIMESTAMP)
    valid = {r["linha"]: r["valido"] for r in cat.prepare_import(batch).select("linha", "valido").collect()}
    expected = decided_one_by_one([r["sku"] for r in products.select("sku").collect()], batch.collect(), valid)
    assert {r["linha"]: (r["outcome"], r["sku"]) for r in outcomes.collect()} == expected
    assert len(set(o for o, _ in expected.values())) == 3
    new = catalog.exceptAll(products).collect()
    assert catalog.count() == products.count() + len(new) and len({r["id"] for r in catalog.select("id").collect()}) == catalog.count()
    assert sorted(r["sku"] for r in new) == sorted(s or "" for o, s in expected.values() if o == "inserted")
