"""Order-dependent folds checked against plain sequential models on random inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from notaflow.operators import movements as mv
from notaflow.operators import stock
from notaflow.plans import stock as stock_plans

PRODUCT_COLUMNS = (
    "id bigint, tipo string, ncm string, nbs string, cbs_rate decimal(7,4), ibs_rate decimal(7,4), "
    "iss_rate decimal(7,4), estoque bigint, sku string, descricao string, fornecedor string"
)
MOVEMENT_COLUMNS = (
    "id string, seq bigint, created_at timestamp_ntz, product_id bigint, mov_type string, natureza string, "
    "finalidade string, cfop string, dest_uf string, dest_city string, dest_city_ibge string, qty bigint, "
    "unit_price decimal(18,2), cbs_rate decimal(7,4), ibs_rate decimal(7,4), iss_rate decimal(7,4), notes string"
)


def sequential_posting(movements, opening):
    """Sequential model: walk every product's movements in seq order."""
    balance = dict(opening)
    out = {}
    for m in sorted(movements, key=lambda r: r["seq"]):
        pid = m["product_id"]
        if pid not in balance:
            out[m["id"]] = ("invalid", None)
            continue
        kind, qty = m["kind"], m["qty"]
        valid = kind is not None and m["valid_other"] and (qty > 0 if kind in ("Entrada", "Saída") else qty >= 0)
        if not valid:
            out[m["id"]] = ("invalid", balance[pid])
        elif kind == "Entrada":
            balance[pid] += qty
            out[m["id"]] = ("accepted", balance[pid])
        elif kind == "Saída":
            if qty > balance[pid]:
                out[m["id"]] = ("rejected", balance[pid])
            else:
                balance[pid] -= qty
                out[m["id"]] = ("accepted", balance[pid])
        else:
            balance[pid] = qty
            out[m["id"]] = ("accepted", balance[pid])
    return out


def _random_ledger(rng: random.Random, n: int, products: int):
    rows, model = [], []
    kinds = ["Entrada", "Saída", "Saída", "Ajuste", " saida ", "ENTRADA", "Devolvido"]
    for i in range(n):
        pid = rng.randint(1, products + 1)  # products + 1 is unknown
        raw_kind = rng.choice(kinds)
        qty = rng.choice([0, 1, 2, 3, 5, 8, 13, -1])
        uf = rng.choice(["SP", "MG", "", "XX"])
        city = rng.choice(["Campinas", "", None])
        seq = rng.randint(1, 10 * n)
        rows.append((f"m{i}", seq * 1000 + i, dt.datetime(2024, 1, 1), pid, raw_kind, "Venda de mercadoria", "Normal",
                     "", uf, city, None, qty, Decimal("10.00"), None, None, None, None))
        kind = {"entrada": "Entrada", "saida": "Saída", "saída": "Saída", "ajuste": "Ajuste"}.get(raw_kind.strip().lower())
        uf_ok = uf in ("SP", "MG") or (uf == "" and kind != "Saída")
        city_ok = kind != "Saída" or bool(city)
        model.append({"id": f"m{i}", "seq": seq * 1000 + i, "product_id": pid, "kind": kind, "qty": qty,
                      "valid_other": uf_ok and city_ok})
    return rows, model


def test_posting_matches_sequential_model(spark):
    rng = random.Random(7)
    products = 6
    opening = {p: rng.choice([0, 2, 5, -1]) for p in range(1, products + 1)}
    prod_rows = [(p, "Bem", "12345678", None, None, None, None, opening[p], f"S-{p}", f"Produto {p}", None) for p in opening]
    rows, model = _random_ledger(rng, 400, products)
    movements = spark.createDataFrame(rows, MOVEMENT_COLUMNS).repartition(5)
    products_df = spark.createDataFrame(prod_rows, PRODUCT_COLUMNS)
    got = {r["id"]: (r["status"], r["saldo"]) for r in mv.post_movements(movements, products_df).collect()}
    expected = sequential_posting(model, opening)
    assert got == expected


def test_posting_never_goes_negative_from_non_negative_start(spark):
    rng = random.Random(11)
    opening = {p: 3 for p in range(1, 5)}
    prod_rows = [(p, "Bem", "12345678", None, None, None, None, 3, f"S-{p}", "x", None) for p in opening]
    rows, _ = _random_ledger(rng, 300, 4)
    posted = mv.post_movements(spark.createDataFrame(rows, MOVEMENT_COLUMNS), spark.createDataFrame(prod_rows, PRODUCT_COLUMNS))
    assert posted.filter("saldo < 0").count() == 0


def test_reform_tax_example(spark):
    prod_rows = [(1, "Bem", "12345678", None, None, None, None, 0, "A", "a", None),
                 (2, "Serviço", None, "123456789", None, None, None, 0, "B", "b", None)]
    rows = [(f"m{p}", p, dt.datetime(2024, 1, 1), p, "Entrada", "", "", "", "SP", "X", None, 3, Decimal("100.00"),
             None, None, None, None) for p in (1, 2)]
    taxes = mv.reform_taxes(spark.createDataFrame(rows, MOVEMENT_COLUMNS), spark.createDataFrame(prod_rows, PRODUCT_COLUMNS))
    got = {r["id"]: r["total_value"] for r in taxes.collect()}
    assert got == {"m1": Decimal("381.00000000"), "m2": Decimal("342.00000000")}


HEADER_COLUMNS = (
    "id bigint, filial_id bigint, emitente_id bigint, destinatario_id bigint, numero bigint, serie int, modelo string, "
    "tipo_operacao string, uf_origem string, uf_destino string, ind_final boolean, data_emissao date, status string, "
    "estoque_postado boolean, recebido_em timestamp_ntz"
)
ITEM_COLUMNS = (
    "nf_id bigint, item int, produto_id bigint, sku string, descricao string, ncm string, cest string, cfop string, "
    "cst_icms string, importado boolean, qtd decimal(14,4), v_unit decimal(18,2), desconto decimal(18,2), "
    "frete decimal(18,2), seguro decimal(18,2), outras decimal(18,2)"
)


def sequential_replay(actions, invoices, lines, opening):
    """Sequential model of issue/cancel with whole-action rejection."""
    stock_ = dict(opening)
    state = {i: (inv["status"], inv["posted"]) for i, inv in invoices.items()}
    out = {}
    for seq, nf, acao in sorted(actions):
        if nf not in invoices:
            out[seq] = (False, None)
            continue
        inv = invoices[nf]
        status, posted = state[nf]
        direction = {"ENTRADA": 1, "SAIDA": -1}.get(inv["tipo"], 0)
        ok, sign = False, None
        if acao == "issue" and status == "RASCUNHO" and lines.get(nf):
            sign = direction
        elif acao == "cancel" and status in ("RASCUNHO", "EMITIDA"):
            sign = -direction if posted else 0
        if sign is not None:
            after = {}
            for p, q in lines.get(nf, {}).items():
                key = (inv["filial"], p)
                after[key] = after.get(key, stock_.get(key, 0)) + sign * q
            if all(v >= 0 for v in after.values()):
                stock_.update(after)
                ok = True
                status, posted = ("EMITIDA", True) if acao == "issue" else ("CANCELADA", False)
        state[nf] = (status, posted)
        out[seq] = (ok, status)
    return out, stock_


@pytest.mark.parametrize("most_folded,rounds", [(10_000, 0), (0, 0), (0, 1), (0, 6)])
def test_action_replay_matches_sequential_model(spark, monkeypatch, most_folded, rounds):
    monkeypatch.setattr(stock, "MOST_FOLDED", most_folded)
    monkeypatch.setattr(stock, "ROUNDS", rounds)
    rng = random.Random(3)
    invoices, header_rows, item_rows, lines = {}, [], [], {}
    for nf in range(1, 41):
        filial = rng.randint(1, 3)
        tipo = rng.choice(["ENTRADA", "SAIDA", "SAIDA"])
        status = rng.choice(["RASCUNHO", "RASCUNHO", "EMITIDA", "CANCELADA"])
        posted = status == "EMITIDA" and rng.random() < 0.7
        invoices[nf] = {"filial": filial, "tipo": tipo, "status": status, "posted": posted}
        header_rows.append((nf, filial, 1, 1, nf, 1, "55", tipo, "SP", "SP", False, dt.date(2024, 1, 1), status, posted,
                            dt.datetime(2024, 1, 1)))
        for item in range(1, rng.randint(0, 4) + 1):
            p = rng.randint(1, 4)
            q = rng.choice([1, 2, 3, 3, 2, -1])
            item_rows.append((nf, item, p, "S", "d", None, None, None, "00", False, Decimal(q), Decimal("1.00"),
                              None, Decimal("0"), Decimal("0"), None))
            lines.setdefault(nf, {})
            lines[nf][p] = lines[nf].get(p, 0) + q
    opening = {(f, p): rng.choice([0, 1, 3, 6]) for f in (1, 2, 3) for p in (1, 2, 3, 4) if rng.random() < 0.8}
    actions = [(s, rng.randint(1, 43), rng.choice(["issue", "issue", "cancel", "reopen"])) for s in range(1, 151)]

    headers = spark.createDataFrame(header_rows, HEADER_COLUMNS)
    items = spark.createDataFrame(item_rows, ITEM_COLUMNS)
    opening_df = spark.createDataFrame(
        [(f, p, Decimal(q)) for (f, p), q in opening.items()], "filial_id bigint, produto_id bigint, qtd decimal(14,4)"
    )
    actions_df = spark.createDataFrame(
        [(s, nf, f" {a.upper()} " if s % 7 == 0 else a, dt.datetime(2024, 1, 1)) for s, nf, a in actions],
        "seq bigint, nf_id bigint, acao string, solicitado_em timestamp_ntz",
    ).repartition(4)
    outcomes = stock.replay_invoice_actions(actions_df, headers, items, opening_df)
    got = {r["seq"]: (r["accepted"], r["status_after"]) for r in outcomes.collect()}
    scaled_lines = {nf: {p: q * stock.QTY_SCALE for p, q in ls.items()} for nf, ls in lines.items()}
    scaled_open = {k: v * stock.QTY_SCALE for k, v in opening.items()}
    expected, final = sequential_replay(actions, invoices, scaled_lines, scaled_open)
    assert got == expected

    balances = stock.final_branch_stock(outcomes, headers, items, opening_df).collect()
    got_stock = {(r["filial_id"], r["produto_id"]): r["qtd"] * stock.QTY_SCALE for r in balances}
    for key, value in final.items():
        assert got_stock.get(key, 0) == value
    assert all(v >= 0 for v in got_stock.values())


def test_lines_are_summed_without_shuffling_their_texts(spark):
    def line(nf, item, product, qty, ncm=None, cest=None):
        return (nf, item, product, "S", "d", ncm, cest, None, "00", False, qty, Decimal("1.00"), None, Decimal("0"), Decimal("0"), None)

    rows = [
        line(1, 1, 7, Decimal(2)), line(1, 1, 7, Decimal(2)), line(1, 2, 7, Decimal("0.5")),
        # Alike but for where a text stands: two lines.
        line(2, 1, 7, Decimal(1), ncm="1"), line(2, 1, 7, Decimal(1), cest="1"), line(2, 2, None, Decimal(9)),
        line(None, 1, 7, Decimal(3)), line(3, None, 8, None), line(3, None, 8, None),
    ]
    summed = stock.invoice_lines_by_product(spark.createDataFrame(rows, ITEM_COLUMNS))
    assert {tuple(r) for r in summed.collect()} == {(1, 7, 25_000), (2, 7, 20_000), (None, 7, 30_000), (3, 8, None)}
    compared = re.findall(r"HashAggregate\(keys=\[([^\]]*)", summed._jdf.queryExecution().executedPlan().toString())
    assert compared and not any("descricao" in keys for keys in compared)


def test_lines_are_summed_once_for_replay_and_final_stock(spark, sf_small, tmp_path, monkeypatch):
    calls, summed = [], stock.invoice_lines_by_product
    monkeypatch.setattr(stock, "invoice_lines_by_product", lambda items: calls.append(1) or summed(items))
    stock_plans.write_action_replay(spark, sf_small, str(tmp_path))
    assert len(calls) == 1
    written = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/estoque").collect()}
    anew = stock_plans.stock_by_branch(spark, sf_small).select("filial_id", "produto_id", "qtd")
    assert written == {tuple(r) for r in anew.collect()} and written


def test_posting_of_one_hot_product_over_few_ranges(spark):
    # Made-up ledger for the test: every movement is for the same product, so
    # the posting order ranges carry the whole ledger of that one product.
    rng = random.Random(23)
    opening = {1: 4}
    prod_rows = [(1, "Bem", "12345678", None, None, None, None, 4, "S-1", "x", None)]
    rows, model = _random_ledger(rng, 500, 1)
    movements = spark.createDataFrame(rows, MOVEMENT_COLUMNS).repartition(7)
    products_df = spark.createDataFrame(prod_rows, PRODUCT_COLUMNS)
    for chunks in (1, 3, 16):
        got = {r["id"]: (r["status"], r["saldo"]) for r in mv.post_movements(movements, products_df, chunks).collect()}
        assert got == sequential_posting(model, opening)
