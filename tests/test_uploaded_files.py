"""Workbooks with differing headers; all contents are made up for the tests."""

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

from notaflow.plans.spreadsheets import SALES_HEADERS, complete_sales, spreadsheet_ingest, spreadsheet_sales_completion
from notaflow.sources.workbooks import header_name, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[list[str | None]]) -> bytes:
    cell = lambda r, c, text: f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{text}</t></is></c>'
    lines = [
        f'<row r="{r}">' + "".join(cell(r, c, text) for c, text in enumerate(row) if text is not None) + "</row>"
        for r, row in enumerate(rows, start=1)
    ]
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
    return file.getvalue()


def test_headers_are_compared_without_accents_case_and_punctuation():
    assert [header_name(h) for h in ("Data/Emissão", " preço ", "Qtd.", "Valor-Unitário")] == ["data_emissao", "preco", "qtd", "valor_unitario"]


def test_workbooks_with_other_headers_and_unreadable_files(spark):
    files = [
        ("a", workbook([["Valor", "TOTAL", "NF"], ["1", "2", "x"], [None, None, None], [None, "3", None]])),
        ("cut", workbook([["NF"], ["x"]])[:100]),
        ("empty", workbook([["NF"]])),
    ]
    rows = read_workbooks(spark.createDataFrame(files, "arquivo string, conteudo binary"), SALES_HEADERS).collect()
    read = [(r["arquivo"], r["linha"], r["valor_total"], r["pedido"]) for r in rows if r["erro"] is None]
    assert sorted(read) == [("a", 1, "2", "x"), ("a", 3, "3", None)]
    assert [r["arquivo"] for r in rows if r["erro"]] == ["cut"]


def test_only_columns_that_a_file_lacks_are_filled(spark):
    day, d = dt.date(2025, 1, 31), Decimal
    rows = [
        ("a", 1, ["data", "preco_unitario"], day, None, None, d("2.50"), None),
        ("a", 2, ["data", "preco_unitario"], None, None, None, None, None),
        ("b", 1, ["pedido", "quantidade", "valor_total"], None, "p", d(3), None, d("10.00")),
        ("b", 2, ["pedido", "quantidade", "valor_total"], None, None, None, None, d("10.00")),
        ("c", 1, ["quantidade"], None, None, d(2), None, None),
    ]
    schema = (
        "arquivo string, linha bigint, colunas array<string>, data date, pedido string, quantidade decimal(14,4), "
        "preco_unitario decimal(18,2), valor_total decimal(18,2)"
    )
    done = complete_sales(spark.createDataFrame(rows, schema)).orderBy("arquivo", "linha").collect()
    assert [(r["pedido"], r["quantidade"], r["preco_unitario"], r["valor_total"]) for r in done] == [
        ("20250131-0", 1, d("2.50"), d("2.50")), (None, 1, None, 0),
        ("p", 3, d("3.33"), 10), (None, None, 0, 10), ("0", 2, 0, 0),
    ]


def test_every_ingested_row_is_completed(spark, sf_mid):
    assert spreadsheet_ingest(spark, sf_mid).count() == spreadsheet_sales_completion(spark, sf_mid).count() > 0


def test_cells_without_references_follow_the_one_before(spark):
    plain = workbook([["NF", "Total"], ["x", "1"]])
    with zipfile.ZipFile(io.BytesIO(plain)) as book:
        parts = {name: book.read(name).decode() for name in book.namelist()}
    sheet = parts["xl/worksheets/s.xml"]
    changed = {
        "none": re.sub(r' r="[A-Z]*[0-9]+"', "", sheet),
        "some": sheet.replace(' r="B2"', "").replace('<row r="2">', "<row>"),
        "broken": sheet.replace('r="A1"', 'r="?"').replace('<row r="1">', '<row r="one">'),
    }
    files = []
    for name, text in changed.items():
        with zipfile.ZipFile(file := io.BytesIO(), "w") as book:
            for part, content in (parts | {"xl/worksheets/s.xml": text}).items():
                book.writestr(part, content)
        files.append((name, file.getvalue()))
    rows = read_workbooks(spark.createDataFrame(files, "arquivo string, conteudo binary"), SALES_HEADERS).collect()
    assert {(r["arquivo"], r["linha"], r["valor_total"], r["pedido"]) for r in rows} == {
        ("none", 1, "1", "x"), ("some", 1, "1", "x"), ("broken", None, None, None)
    }
