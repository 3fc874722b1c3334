"""Files in several layouts, ERP exports and schema rules; all contents are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from notaflow.operators import catalog_search
from notaflow.operators.catalog_search import search_catalog
from notaflow.operators.constraints import RULE_SCHEMA, violations
from notaflow.operators.ordering import exact_percentiles
from notaflow.operators.quality import invoice_constraints
from notaflow.plans import catalog, quality
from notaflow.sources.delimited import BRAZILIAN, ISO, read_delimited, read_mixed_exchange, write_delimited, write_exchange
from notaflow.sources.erp_export import read_records, restore_table, unknown_fields
from notaflow.sources.invoice_json import read_invoice_documents, write_invoice_documents
from notaflow.sources.municipality_files import read_municipality_files
from notaflow.sources.tables import read_table


def test_a_folder_with_files_of_both_dialects_reads_back(spark, tmp_path):
    rows = [(i, t, dt.datetime(2025, 1, 31), Decimal("-1234.5600"), True) for i, t in enumerate(["a;b,c", None, "", 'say "x;y"', "1,5"])]
    df = spark.createDataFrame(rows, "linha long, texto string, data timestamp_ntz, valor decimal(14,4), void boolean")
    for name, dialect in (("pt", BRAZILIAN), ("iso", ISO)):
        write_exchange(df, f"{tmp_path}/mixed/{name}", dialect)
    back = read_mixed_exchange(spark, f"{tmp_path}/mixed/*", df.schema, (BRAZILIAN, ISO))
    assert sorted(back.collect()) == sorted([*df.collect(), *df.collect()])


def test_delimited_files_may_differ_in_separator_and_columns(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "a.csv").write_text("\ufeffsku;nome\n001;\"x;y\"\n", encoding="utf-8")
    (folder / "b.csv").write_text("nome,sku,extra\nz,002,1\n", encoding="utf-8")
    read = read_delimited(spark, str(folder), required=("sku", "nome"))
    assert {(r["sku"], r["nome"], r["extra"]) for r in read.collect()} == {("001", "x;y", None), ("002", "z", "1")}
    write_delimited(read.select("sku", "nome"), f"{tmp_path}/out", sep="|")
    assert {(r["sku"], r["nome"]) for r in read_delimited(spark, f"{tmp_path}/out", exact=False).collect()} == {("001", "x;y"), ("002", "z")}
    with pytest.raises(ValueError, match="missing"):
        read_delimited(spark, str(folder), required=("ean",))


def test_municipality_cells_show_what_they_are(spark, tmp_path):
    (tmp_path / "a").write_text('sp;;"Mogi, das Cruzes";3530607\nXX;only two\n', encoding="utf-8")
    (tmp_path / "b").write_text("123456, Rio ,RJ,99\n,,\n", encoding="utf-8")
    found = {tuple(r) for r in read_municipality_files(spark, str(tmp_path)).collect()}
    assert found == {("sp", "Mogi, das Cruzes", "3530607"), ("XX", "only two", None), ("RJ", "Rio", "123456"), (None, None, None)}


def test_erp_exports_with_missing_old_and_unknown_fields(spark):
    texts = [
        '{"suppliers":[{"id":9007199254740993,"nome":" "},{"id":2,"ativo":false,"fax":"1"}],"products":[],"other":[{"id":1}]}',
        '{"movements":[{"id":"a","op_nature":"Venda","qty":3,"unit_price":0.10,"created_at":"2025-01-31 23:59:58.123456"},'
        '{"id":"b","natureza":"","qty":"many","fax":5}]}',
        '{"movements":[{"id":"cut', None, "[]",
    ]
    records = read_records(spark.createDataFrame([(t,) for t in texts], "texto string"))
    assert sorted(map(tuple, restore_table(records, "suppliers").collect())) == [("2", "", False), ("9007199254740993", " ", True)]
    moves = {r["id"]: tuple(r)[1:] for r in restore_table(records, "movements").collect()}
    assert moves == {
        "a": ("Venda", "Normal", 3, Decimal("0.10"), dt.datetime(2025, 1, 31, 23, 59, 58, 123456)),
        "b": ("", "Normal", None, Decimal("0.00"), None),
    }
    assert restore_table(records, "products").isEmpty()
    assert sorted(map(tuple, unknown_fields(records).collect())) == [("movements", "fax", "BIGINT", 1), ("suppliers", "fax", "STRING", 1)]


def test_rules_as_data_find_what_the_invoice_check_finds(spark, data_root):
    folder = f"{data_root.rstrip('/')}/odd"
    tables = {name: read_table(spark, folder, name) for name in ("nf_cabecalho", "nf_itens", "produtos", "pessoas")}
    items = tables["nf_itens"].withColumn("id", F.col("nf_id"))
    rules = [
        ("nf_cabecalho", "pk_cabecalho", "id", "repetido", None), ("nf_cabecalho", "nn_data_emissao", "data_emissao", "nulo", None),
        ("nf_cabecalho", "fk_destinatario", "destinatario_id", "sem_referencia", "pessoas.id"),
        ("nf_itens", "fk_itens_produto", "produto_id", "sem_referencia", "produtos.id"),
    ]
    found = violations(tables | {"nf_itens": items}, spark.createDataFrame(rules, RULE_SCHEMA)).groupBy("coluna").count()
    expected = invoice_constraints(*tables.values()).where(F.col("regra").isin([r[1] for r in rules])).groupBy("regra").agg(F.sum("linhas"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_percentiles_equal_sparks_own(spark):
    values = spark.range(5000).selectExpr("if(id % 50 = 0, null, if(id % 3 = 0, 7.5, pow(id % 97, 5) / 8 - id)) AS v")
    shares = [0.0, 0.013, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert exact_percentiles(values, shares) == values.agg(F.percentile("v", shares)).first()[0]
    assert exact_percentiles(values.limit(0), shares) is None
    assert exact_percentiles(spark.range(1), shares) == [0.0] * len(shares)


def test_searches_find_short_and_rare_parts(spark):
    fields = "id long, sku string, descricao string, ncm string, ean string, marca string, categoria string"
    products = spark.createDataFrame([
        (1, "AB-1", "Cabo USB 2m", "12345678", "789", "Nova Era", None), (2, "ab-12", "cabo", None, None, " nova era ", "Áudio"), (3, None, "", None, None, None, None),
    ], fields)
    searches = [
        ("sku", "ab-1", None, []), ("short", None, None, ["m", "2"]), ("brand", None, "nova", ["cabo", "cabo"]), ("code", None, None, ["2123.45"]),
        ("accent", None, None, ["audio"]), ("nothing", None, None, []), ("absent", None, None, ["cabo", "zzz"]),
    ]
    found = search_catalog(products, spark.createDataFrame(searches, "busca string, sku string, marca string, termos array<string>"))
    assert sorted(map(tuple, found.collect())) == [
        ("brand", 1, 1, 79), ("brand", 2, 2, 79), ("code", 1, 1, 25), ("short", 1, 1, 24), ("sku", 1, 1, 80), ("sku", 2, 2, 55)
    ]


def test_counts_of_import_and_audit_are_written(spark, sf_small, tmp_path):
    returned = catalog.write_catalog_import(spark, sf_small, f"{tmp_path}/i")
    assert spark.read.parquet(f"{tmp_path}/i/contagem").first().asDict() == returned
    outcomes = {r["outcome"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/i/resultados").groupBy("outcome").count().collect()}
    assert {k: v for k, v in returned.items() if k != "rows"} == {k: outcomes.get(k, 0) for k in ("inserted", "updated", "invalid")}
    returned = quality.write_state_audit(spark, sf_small, f"{tmp_path}/a")
    people, fixes = read_table(spark, sf_small, "pessoas"), spark.read.parquet(f"{tmp_path}/a/correcoes")
    assert returned == {"verificados": people.where("ativo").count(), "corrigidos": fixes.where("corrigido").count()}


def test_a_search_looks_only_at_products_with_its_whole_code(spark, monkeypatch):
    rows = [(i, f"XYZ-{i:06d}", f"cabo {i}") for i in range(3000)]
    empty = [F.lit(None).cast("string").alias(c) for c in ("ncm", "ean", "marca", "categoria")]
    products = spark.createDataFrame(rows, "id long, sku string, descricao string").select("*", *empty)
    searches = spark.createDataFrame([(i, f"xyz-{i:06d}", None, []) for i in range(0, 3000, 10)], "busca long, sku string, marca string, termos array<string>")
    scored = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda score: scored.add(1) or score, "int").asNondeterministic()
    points = catalog_search._score
    monkeypatch.setattr(catalog_search, "_score", lambda: seen(points()))
    assert sorted((r["busca"], r["id"]) for r in search_catalog(products, searches).collect()) == [(i, i) for i in range(0, 3000, 10)]
    assert scored.value < 2 * searches.count()


def test_invoice_documents_take_less_room_than_their_text(spark, tmp_path):
    documents = spark.range(2000, numPartitions=1).selectExpr("struct(id, 'RASCUNHO' as status) as cabecalho")
    write_invoice_documents(documents, f"{tmp_path}/notas")
    text = sum(len(r["value"]) + 1 for r in spark.read.text(f"{tmp_path}/notas").collect())
    assert sum(f.stat().st_size for f in (tmp_path / "notas").glob("part-*")) < text / 4
    assert sorted(read_invoice_documents(spark, f"{tmp_path}/notas", documents.schema).collect()) == documents.collect()
