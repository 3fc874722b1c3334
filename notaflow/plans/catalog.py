"""Catalog jobs over a folder of tables (products, import batch, movements)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.text import trim_all
from notaflow.operators import catalog as cat
from notaflow.operators.catalog_search import search_for_batch
from notaflow.session import materialize, new_work_dir
from notaflow.sources.tables import read_table

# Time stamped on products changed by a job run.
RUN_TIMESTAMP = dt.datetime(2026, 1, 1, 0, 0, 0)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produtos")


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produtos_lote")


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.validate_catalog(_products(spark, data_dir))


def product_form_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of the product form: those of the catalog, and the CEST."""
    return cat.validate_catalog(_products(spark, data_dir), check_cest=True)


def catalog_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.issue_counts(_products(spark, data_dir))


def fiscal_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.normalize_fiscal_codes(_products(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.null_profile(_products(spark, data_dir))


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.low_stock(_products(spark, data_dir), threshold=5)


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.inventory_value(_products(spark, data_dir))


def sku_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.assign_skus(_batch(spark, data_dir).select("linha", "sku", "categoria"), _products(spark, data_dir))


def catalog_bulk_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every import row; the new catalog and the counts are written beside the outcomes."""
    out = new_work_dir(spark, "importacao")
    write_catalog_import(spark, data_dir, out)
    return spark.read.parquet(f"{out}/resultados")


def catalog_new_products_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, skipped and invalid rows of every import file; the new catalog and each row's outcome are written."""
    outcomes, catalog = cat.import_new_products(_products(spark, data_dir), _batch(spark, data_dir), RUN_TIMESTAMP)
    outcomes = materialize(outcomes, "resultados")
    materialize(catalog, "catalogo")
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "skipped", "invalid")]
    return outcomes.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"), *counts)


def supplier_delete_unlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of deleted suppliers with their new link; the remaining people and all products are written."""
    report, people, products = cat.delete_inactive_suppliers(read_table(spark, data_dir, "pessoas"), _products(spark, data_dir))
    materialize(people, "pessoas")
    materialize(products, "produtos")
    return report


def catalog_upsert_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after the upsert, as written; the counts are written too."""
    products, counts = cat.upsert_by_sku(_products(spark, data_dir), _batch(spark, data_dir))
    materialize(counts, "contagem")
    return materialize(products, "produtos")


# Category whose products are switched together.
TOGGLE_CATEGORY = "Brinquedos"


def catalog_bulk_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that were switched; the changed catalog is written too."""
    write_toggle(spark, data_dir, new_work_dir(spark, "catalogo"))
    return cat.majority_toggle(_products(spark, data_dir), trim_all("categoria") == TOGGLE_CATEGORY, RUN_TIMESTAMP)


def catalog_flags_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active flags that contradict the stock movements, turned round; the changed catalog is written too."""
    products = _products(spark, data_dir)
    keys = cat.flags_against_use(products, read_table(spark, data_dir, "movimentos"))
    changes = materialize(cat.flip_flags(products, keys, RUN_TIMESTAMP), "trocas")
    cat.apply_toggle(products, changes).write.parquet(new_work_dir(spark, "catalogo"))
    return changes


def product_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion report; the remaining products and movements are written too."""
    return write_delete_cascade(spark, data_dir, new_work_dir(spark, "exclusao"))


# Saved searches of the product search screen.
SEARCHES = [
    {"marca": "vexon", "categoria": "eletrônicos"},
    {"termo": "cabo"},
    {"ativo": True, "descricao": "fone"},
]


def product_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.search_products(_products(spark, data_dir), SEARCHES, k=20)


# Saved code searches: an id, a SKU, a barcode start with a CFOP, any code, a chapter of the NCM.
CODE_SEARCHES = [{"id": "12"}, {"sku": "eletrn-000001"}, {"ean": "7891", "cfop": "5102"}, {"codigo": "000001"}, {"ncm": "84"}]


def catalog_code_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found by whole or partial codes, best first."""
    return cat.search_codes(_products(spark, data_dir), CODE_SEARCHES)


def catalog_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each row of the import batch may duplicate or replace, best first."""
    return search_for_batch(_products(spark, data_dir), _batch(spark, data_dir))


def registration_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers and products with the first registration rule that each breaks."""
    return cat.registration_errors(read_table(spark, data_dir, "pessoas"), _products(spark, data_dir))


def catalog_facet_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.facet_search(_products(spark, data_dir), "usb", active=True, kind="Bem")


def catalog_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per kind, category and brand for a search for cables, with two categories ticked."""
    return cat.facet_counts(_products(spark, data_dir), "cabo", {"categoria": ["Eletrônicos", "Informática"]})


def sku_set_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.reconcile_skus(_products(spark, data_dir), _batch(spark, data_dir))


def write_catalog_import(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Run the bulk import and write the new catalog, the outcomes and the counts."""
    out = out_dir.rstrip("/")
    outcomes, new_catalog = cat.import_catalog(_products(spark, data_dir), _batch(spark, data_dir), RUN_TIMESTAMP)
    outcomes.write.mode("overwrite").parquet(f"{out}/resultados")
    new_catalog.write.mode("overwrite").parquet(f"{out}/catalogo")
    cat.import_counts(spark.read.parquet(f"{out}/resultados")).write.mode("overwrite").parquet(f"{out}/contagem")
    counts = spark.read.parquet(f"{out}/contagem").first().asDict()
    if counts["inserted"] + counts["updated"] + counts["invalid"] != counts["rows"]:
        raise RuntimeError(f"import outcomes do not add up: {counts}")
    return counts


def write_toggle(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Apply the majority toggle and write the changed catalog; returns the products switched."""
    products = _products(spark, data_dir)
    changes = cat.majority_toggle(products, trim_all("categoria") == TOGGLE_CATEGORY, RUN_TIMESTAMP)
    cat.apply_toggle(products, changes).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/catalogo")
    return changes.count()


def write_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write products and movements without the inactive products; return the report."""
    out = out_dir.rstrip("/")
    report, products, movements = cat.delete_inactive(_products(spark, data_dir), read_table(spark, data_dir, "movimentos"))
    products.write.mode("overwrite").parquet(f"{out}/produtos")
    movements.write.mode("overwrite").parquet(f"{out}/movimentos")
    return report
