"""JSON store exports against Python's own parser."""

import json
from decimal import Decimal

from notaflow.plans.json_stores import json_store_ingest
from notaflow.sources.json_store import parse_documents, read_entities, read_rate_maps, read_stock_maps


def test_every_record_of_the_exports_is_read(spark, sf_mid):
    expected = []
    for name, text in spark.read.parquet(f"{sf_mid}/exportacoes_json.parquet").select("arquivo", "texto").collect():
        try:
            document = json.loads(text, parse_float=Decimal)
        except json.JSONDecodeError:
            expected.append(("ilegivel", name, None, None, None))
            continue
        document = {"items": document} if isinstance(document, list) else document
        for r in document.get("items", []):
            active = True if r.get("ativo") is None else bool(r["ativo"])
            expected.append(("produtos", name, r["id"], r.get("preco_venda"), active))
        for branch, products in document.get("by_filial", {}).items():
            expected += [("estoque", name, int(branch), int(product), n) for product, n in products.items()]
        for state, r in document.get("ufs", {}).items():
            expected.append(("aliquotas", name, state, r["aliq_icms_interna"], r.get("aliq_fcp", 0)))
    columns = {
        "produtos": ("id", "preco_venda", "ativo"), "estoque": ("filial_id", "produto_id", "qtd"),
        "aliquotas": ("uf", "aliq_icms_interna", "aliq_fcp"), "ilegivel": ("id", "uf", "qtd"),
    }
    found = [(r["tabela"], r["arquivo"], *[r[c] for c in columns[r["tabela"]]]) for r in json_store_ingest(spark, sf_mid).collect()]
    assert {r[0] for r in found} >= {"produtos", "estoque", "aliquotas"}
    assert len(found) == len(expected) and set(found) == set(expected)


def test_defaults_flags_and_truncated_documents(spark):
    # Made-up documents; the last three are no whole JSON on purpose.
    texts = [
        ' [{"id": 1, "flag_importado": 1, "ativo": 0, "preco_venda": "x"}, {"id": 2, "ativo": null}]',
        '{"seq": 3, "items": [{"id": 3, "flag_importado": true, "ativo": false, "preco_venda": 1.5}]}',
        '{"by_filial": {"7": {"8": 1.25}}}', '{"ufs": {"sp": {"aliq_icms_interna": 18.0}}}', '{"items": []}',
        '[{"id": 4}, {"id"', '{"items": [{"id": 5}, {"i', "",
    ]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "arquivo string, texto string")
    parsed = parse_documents(docs, "produtos")
    products = read_entities(parsed, "produtos").select("id", "flag_importado", "ativo", "preco_venda").collect()
    assert sorted(map(tuple, products)) == [(1, True, False, None), (2, False, True, None), (3, True, False, Decimal("1.50"))]
    assert [tuple(r) for r in read_stock_maps(parsed).collect()] == [("2", 7, 8, Decimal("1.25"))]
    assert [tuple(r) for r in read_rate_maps(parsed).collect()] == [("3", "SP", 18, 0)]
    assert {r["arquivo"] for r in parsed.where("not legivel").collect()} == {"5", "6", "7"}
