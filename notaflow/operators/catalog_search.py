"""Catalog search for whole tables of searches, through an index of character runs.

Every product is listed under the runs of a few lengths in the words of its
text. A part of a search can only occur in a product that has each of the part's
runs, so a search looks at the products of its rarest run alone, and scores
those. A part is looked up by the longest runs that fit in it: a whole code is
in few products, however many the catalog has, and three of its digits in most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions.text import WHITE_SPACE, blank_to_null, digits_only, trim_all
from notaflow.operators.catalog import SEARCH_TEXT_FIELDS
from notaflow.operators.ordering import ranked_by_value_and_id
from notaflow.session import materialize

#: Lengths of the runs. Parts under ``SHORT`` characters are looked up only for searches that have no longer ones.
RUNS, SHORT = (1, 2, 3, 4, 5, 8, 12), 3
#: Points of a field criterion: equal, at the start, anywhere.
FIELD_POINTS = {"sku": (80, 55, 35), "marca": (60, 55, 35)}
TERM_POINTS = 12
#: A term with so many digits is a code: only its digits count.
CODE_DIGITS, CODE_POINTS = 6, 25
#: Marks runs of the digits that are left when everything else is taken out of a text.
DIGITS = "#"


def words(text: Column | str) -> Column:
    """The lower-cased words of a text; no words for NULL or blank text."""
    return F.filter(F.split(F.lower(trim_all(text)), f"{WHITE_SPACE}+"), lambda word: word != "")


def _runs(text: Column, length: int) -> Column:
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(length)))


def _is_code(term: Column) -> Column:
    return F.length(digits_only(term)) >= CODE_DIGITS


def _keys(text: Column, length: int, mark: str) -> Column:
    """Numbers that stand for the runs of a text; should two runs share one, the score tells their products apart."""
    return F.transform(_runs(text, length), lambda run: F.xxhash64(F.lit(mark), run))


def _keys_of_search() -> Column:
    """What a product's list must have, as (``marca_digitos``, ``tamanho``, ``trechos``) for each part of the search."""
    def longest(part: Column, mark: str) -> Column:
        found = F.lit(None)
        for n in RUNS:
            runs = F.struct(F.lit(mark).alias("marca_digitos"), F.lit(n).alias("tamanho"), _keys(part, n, mark).alias("trechos"))
            found = F.when(F.length(part) >= n, runs).otherwise(found)
        return found

    fields = F.flatten(F.array(*[F.coalesce(words(c), F.array().cast("array<string>")) for c in FIELD_POINTS]))
    plain = F.concat(fields, F.filter("termos", lambda t: ~_is_code(t)))
    codes = F.transform(F.filter("termos", _is_code), digits_only)
    long = F.filter(plain, lambda part: F.length(part) >= SHORT)
    used = F.when(F.size(long) + F.size(codes) > 0, long).otherwise(plain)
    return F.concat(F.transform(used, lambda part: longest(part, "")), F.transform(codes, lambda part: longest(part, DIGITS)))


def _score() -> Column:
    """Points of a product for a search; NULL unless all parts of the search match."""
    score = F.lit(0)
    for field, (equal, start, within) in FIELD_POINTS.items():
        own, wanted = F.col(f"p.{field}"), F.col(f"s.{field}")
        points = F.when(own == wanted, equal).when(F.startswith(own, wanted), start).when(F.contains(own, wanted), within)
        score = score + F.when(wanted.isNull(), 0).otherwise(points)
    points = lambda t: F.when(_is_code(t), F.when(F.contains("p.digitos", digits_only(t)), CODE_POINTS)).when(F.contains("p.texto", t), TERM_POINTS)
    return score + F.aggregate("s.termos", F.lit(0), lambda total, term: total + points(term))


def search_catalog(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Every product that a search finds, for each of ``searches``.

    ``searches`` has ``busca`` (a unique key), ``sku``, ``marca`` (NULL: not
    asked for) and ``termos`` (words that must occur in the product's joined
    text fields), all trimmed and lower-cased. All parts must match, and their
    points add up. Returns ``busca``, ``id``, ``posicao`` (by score, then id)
    and ``score``. A search without any part finds nothing.
    """
    text = F.lower(F.concat_ws(" ", *[F.col(c).cast("string") for c in SEARCH_TEXT_FIELDS]))
    fields = [F.lower(trim_all(c)).alias(c) for c in FIELD_POINTS]
    texts = materialize(products.select("id", *fields, text.alias("texto"), digits_only(text).alias("digitos")), "textos")
    searches = materialize(searches.select("busca", *FIELD_POINTS, "termos"), "buscas")

    parts = searches.select("busca", F.explode(_keys_of_search()).alias("parte")).select("busca", "parte.*")
    wanted = materialize(parts.select("busca", "marca_digitos", "tamanho", F.explode("trechos").alias("trecho")), "trechos")
    # At most two kinds of each length: products are listed only under those that some search has.
    kinds = sorted(tuple(kind) for kind in wanted.select("marca_digitos", "tamanho").distinct().collect())
    lists = [F.array().cast("array<bigint>")]
    for mark, n in kinds:
        lists.append(_keys(F.col("digitos"), n, mark) if mark else F.flatten(F.transform(words("texto"), lambda word: _keys(word, n, ""))))
    listed = texts.select("id", F.explode(F.array_distinct(F.concat(*lists))).alias("trecho"))
    frequency = listed.groupBy("trecho").count()
    # A run that no product has counts zero: it is the rarest, and finds nothing.
    counted = wanted.select("busca", "trecho").join(frequency.hint("merge"), "trecho", "left")
    rarest = counted.groupBy("busca").agg(F.min_by("trecho", F.struct(F.coalesce("count", F.lit(0)), "trecho")).alias("trecho"))
    # Stored, so that the join deals both sides anew and can split a run that very many products have.
    candidates = listed.join(materialize(rarest, "raros").hint("merge"), "trecho").select("busca", "id")
    compared = candidates.join(searches.alias("s"), "busca").join(texts.alias("p"), "id")
    hits = materialize(compared.select("busca", "id", _score().alias("score")).where("score IS NOT NULL"), "achados")
    return ranked_by_value_and_id(hits, "score", descending=True, within=["busca"]).select("busca", "id", "posicao", "score")


def search_for_batch(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Products that each row of an import batch may duplicate or replace.

    Three searches for a row: by its SKU (``sku``), by all words of its
    description (``texto``), and by its brand with the first of these words
    (``marca``); those lacking a value are left out. Rows that ask for the same
    are searched for once. Returns ``linha``, ``busca``, ``id``, ``posicao`` and ``score``.
    """
    no_text, no_terms = F.lit(None).cast("string"), F.array().cast("array<string>")
    sku, brand, terms = F.lower(blank_to_null("sku")), F.lower(blank_to_null("marca")), F.coalesce(words("descricao"), no_terms)
    asked = [
        (sku.isNotNull(), "sku", sku, no_text, no_terms),
        (F.size(terms) > 0, "texto", no_text, no_text, terms),
        (brand.isNotNull() & (F.size(terms) > 0), "marca", no_text, brand, F.slice(terms, 1, 1)),
    ]
    made = F.array_compact(F.array(*[
        F.when(has, F.struct(F.lit(kind).alias("tipo"), s.alias("sku"), m.alias("marca"), t.alias("termos"))) for has, kind, s, m, t in asked
    ]))
    rows = batch.select("linha", F.explode(made).alias("c")).select("linha", "c.*")
    rows = materialize(rows.withColumn("pedido", F.to_json(F.struct("sku", "marca", "termos"))), "pedidos")
    # Searches go by number, which takes less room than their text in every row found; stored, they keep it.
    searches = materialize(rows.dropDuplicates(["pedido"]).withColumn("busca", F.monotonically_increasing_id()), "numeradas")
    found = search_catalog(products, searches)
    numbered = rows.select("linha", "tipo", "pedido").join(searches.select("pedido", "busca"), "pedido")
    return numbered.select("linha", "tipo", "busca").join(found, "busca").select("linha", F.col("tipo").alias("busca"), "id", "posicao", "score")
