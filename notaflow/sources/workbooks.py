"""Workbook (.xlsx) files to one table tagged with the source file.

Each file is read whole by one task on an executor; the sheet XML is parsed
there with the standard library (no spreadsheet package is needed). Every cell
comes back as text, like the CSV readers, so codes keep their leading zeros;
the first row is the header.
"""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

#: What broken, encrypted or unusual files raise; each costs only itself.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ValueError, RuntimeError, ElementTree.ParseError)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref.rstrip("0123456789"):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(book: zipfile.ZipFile, sheet: int | str) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[sheet : sheet + 1] if isinstance(sheet, int) else [s for s in sheets if s.get("name") == sheet]
    rel_id = chosen[0].get(_REL_NS) if chosen else None
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"sheet {sheet!r} not found")


def workbook_cells(content: bytes, sheet: int | str = 0) -> Iterator[tuple[int, int, str]]:
    """(row, column, text) of every non-empty cell of one sheet (0-based row and column).

    Rows and cells may leave out their references; they then follow the one before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        root = ElementTree.fromstring(book.read(_sheet_path(book, sheet)))
        r = -1
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r, column = int(row.get("r", r + 2)) - 1, -1
            for cell in row.findall("m:c", _NS):
                kind = cell.get("t")
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = cell.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    text = shared[int(v.text)] if kind == "s" else v.text
                yield r, column, text


def header_name(text: str) -> str:
    """A header without accents, case and punctuation: ``Data/Emissão`` becomes ``data_emissao``."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower()
    return "_".join(re.findall(r"[^\W_]+", plain))


def _rows_of_files(aliases: dict[str, tuple[str, ...]], sheet: int | str):
    def rows_of(name: str, content: bytes) -> pd.DataFrame:
        rows: dict[int, dict[int, str]] = {}
        for row, column, text in workbook_cells(content, sheet):
            rows.setdefault(row, {})[column] = text
        headers: dict[str, int] = {}
        for column, text in sorted(rows.pop(0, {}).items()):
            headers.setdefault(header_name(text), column)
        places = {field: next((headers[n] for n in names if n in headers), None) for field, names in aliases.items()}
        table = pd.DataFrame({"arquivo": name, "linha": pd.Series(sorted(rows), dtype="int64")})
        present = [field for field, place in places.items() if place is not None]
        table["colunas"] = pd.Series([present] * len(table), dtype=object)
        for field, place in places.items():
            table[field] = pd.Series([rows[row].get(place) for row in table["linha"]], dtype=object)
        return table.assign(erro=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["arquivo"], batch["conteudo"]):
                try:
                    yield rows_of(name, bytes(content))
                except UNREADABLE as error:
                    empty = dict.fromkeys(["linha", "colunas", *aliases])
                    yield pd.DataFrame([{"arquivo": name, **empty, "erro": f"{type(error).__name__}: {error}"}])
    return run


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """``arquivo`` and ``conteudo`` of every workbook in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(F.col("path").alias("arquivo"), F.col("content").alias("conteudo"))


def read_workbooks(files: DataFrame, aliases: dict[str, tuple[str, ...]], sheet: int | str = 0) -> DataFrame:
    """Rows of one sheet of every workbook in ``files`` (``arquivo``, ``conteudo``), as text.

    ``aliases`` gives the header names of each column, the preferred one
    first; see ``header_name``. ``linha`` is 1 for the row below the header,
    rows without cells count but are left out, and ``colunas`` lists the columns that the file has. A file that cannot be
    read gives a single row with its ``erro``.
    """
    texts = ", ".join(f"{field} string" for field in aliases)
    schema = f"arquivo string, linha bigint, colunas array<string>, {texts}, erro string"
    return files.select("arquivo", "conteudo").mapInPandas(_rows_of_files(aliases, sheet), schema)
