"""Secrets in documents: a wide search, and a random forest that removes false positives.

Candidates are all long runs of key-like characters, passwords in addresses, and
whatever is assigned to a name such as ``password`` or ``api_key``, however short it is. Most are
harmless: checksums, versions, account numbers, paths, placeholders. A forest trained on
findings that people have labelled tells them apart by length, by how the
characters change, by how much of the run is made of ordinary words, and by the
document's path and the words next to it.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.session import materialize

LONG_RUN = re.compile(r"[A-Za-z0-9+/_.\-]{16,}={0,2}")
#: The password in an address such as ``db://user:password@host``.
IN_ADDRESS = re.compile(r"://[^\s/:@]{0,64}:([^\s/@]{1,256})@")
#: Parts of names whose values are looked at, in any case.
KEY_NAMES = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential", "auth")
#: A key-like name, an equals sign or colon, and the value: in quotes, or up to white space or the next ``&name=``,
#: after the word that names a way of authorisation.
ASSIGNED = re.compile(
    rf"""(?:{"|".join(KEY_NAMES)})"""
    r"""[\w.\-]{0,64}["'`\]]{0,2}[ \t]{0,8}(?::=|=>|=|:)[ \t]{0,8}"""
    r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["'`]?(?:(?:bearer|basic)[ \t]{1,8}(?=\S))?((?:(?!&[\w.\-]{1,64}=)[^\s"'`])(?:(?!&[\w.\-]{1,64}=)\S)*))""",
    re.IGNORECASE,
)
#: What ends a statement or bracket after a value without quotes.
CLOSING = ";,)]}\"'`"
WORDS_IN_RUN = re.compile(r"[a-z]{4,}")
#: Parts of a path that speak for harmless findings.
HARMLESS_PATHS = ("test", "example", "sample", "fixture", "doc", "lock", "vendor")
#: Neighbouring words are hashed into this many features on each side.
NEIGHBOUR_BUCKETS = 48
#: Characters looked at on each side of a candidate.
NEIGHBOURHOOD = 40


def _assignments(text: str) -> Iterator[re.Match[str]]:
    """The matches of ``ASSIGNED``, tried only where one of the names stands: most texts have none."""
    folded = text.lower()
    if len(folded) != len(text):  # A few letters become two in lower case, which moves the places.
        yield from ASSIGNED.finditer(text)
        return
    places = []
    for name in KEY_NAMES:
        at = folded.find(name)
        while at >= 0:
            places.append(at)
            at = folded.find(name, at + 1)
    end = 0
    for at in sorted(places):
        if at >= end and (m := ASSIGNED.match(text, at)):
            end = m.end()
            yield m


def candidates(text: str | None) -> list[tuple[int, int]]:
    """Start and length of everything that could be a secret, in code points and in order.

    A long run inside an assigned value is part of that candidate.
    """
    text = text or ""
    found = []
    for m in _assignments(text):
        value = m[m.lastindex]
        found.append((m.start(m.lastindex), len(value.rstrip(CLOSING) or value) if m.lastindex == 3 else len(value)))
    starts = [start for start, _ in found]
    for m in IN_ADDRESS.finditer(text):
        before = bisect_left(starts, m.end(1)) - 1
        if before < 0 or sum(found[before]) <= m.start(1):
            found.append((m.start(1), len(m[1])))
    found.sort()
    assigned = iter([*found, (len(text), 0)])
    start, length = next(assigned)
    for m in LONG_RUN.finditer(text):
        while start + length <= m.start() and length:
            start, length = next(assigned)
        if not (start <= m.start() and m.end() <= start + length) and any(c.isalnum() for c in m[0]):
            found.append((m.start(), len(m[0])))
    return sorted(found)


def candidates_of(text: str) -> Column:
    """``candidates`` of a text column: an array of ``start`` and ``length``."""

    @F.pandas_udf("array<struct<start:long,length:long>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "length": n} for a, n in candidates(t)] for t in texts], dtype=object)

    return found(text)


def _kind(character: str) -> str:
    return "0" if character.isdigit() else "A" if character.isupper() else "a" if character.isalpha() else "-"


def features(text: str, start: int, length: int, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows about one candidate."""
    run = text[start : start + length]
    kinds = Counter(map(_kind, run))
    pairs = Counter(zip(run, run[1:]))
    shares = np.array(list(Counter(run).values())) / length
    covered = sum(len(w) for w in WORDS_IN_RUN.findall(run.lower()) if w in dictionary)
    known = [
        length,
        *(kinds[k] / length for k in "0Aa-"),
        sum(_kind(a) != _kind(b) for a, b in zip(run, run[1:])) / length,
        len(pairs) / length,
        float(-(shares * np.log2(shares)).sum()),
        float(all(c in "0123456789abcdef" for c in run.lower())),
        covered / length,
        run.count("/"),
        run.count("."),
        *(float(part in (path or "").lower()) for part in HARMLESS_PATHS),
    ]
    near = np.zeros(2 * NEIGHBOUR_BUCKETS)
    sides = text[max(0, start - NEIGHBOURHOOD) : start], text[start + length : start + length + NEIGHBOURHOOD]
    for side, words in enumerate((re.findall(r"\w+|[^\w\s]", sides[0].lower())[-3:], re.findall(r"\w+|[^\w\s]", sides[1].lower())[:2])):
        for word in words:
            near[side * NEIGHBOUR_BUCKETS + zlib.crc32(word.encode()) % NEIGHBOUR_BUCKETS] = 1
    return known + near.tolist()


@dataclass
class SecretFilter:
    """The trained forest and the dictionary that its features use; without a forest nothing is judged."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]


def common_words(texts: list[str], least_texts: int = 3, most_words: int = 20_000) -> frozenset[str]:
    """Words of four letters and more that several texts have, the most frequent ones."""
    spread = Counter(w for t in texts for w in set(WORDS_IN_RUN.findall(t.lower())))
    return frozenset(w for w, n in spread.most_common(most_words) if n >= least_texts)


def train_filter(findings: DataFrame, dictionary_texts: int = 2000, trees: int = 40, depth: int = 8) -> SecretFilter:
    """Train on labelled findings: ``text``, ``path``, ``start``, ``length`` and ``secret`` (boolean).

    Rows with a null text or label are skipped. Without findings of both labels
    there is no forest. The dictionary comes from up to ``dictionary_texts`` of
    the texts.
    """
    known = materialize(findings.where("text is not null and secret is not null"), "findings")
    texts = known.select("text").orderBy(F.xxhash64("text")).limit(dictionary_texts).collect()
    dictionary = common_words([r["text"] for r in texts])

    @F.pandas_udf("array<double>")
    def described(text: pd.Series, start: pd.Series, length: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(*row, dictionary) for row in zip(text, start, length, path)], dtype=object)

    if known.select("secret").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    rows = known.select(array_to_vector(described("text", "start", "length", "path")).alias("features"), F.col("secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird").fit(rows)
    return SecretFilter(forest, dictionary)


def scan(docs: DataFrame, model: SecretFilter, threshold: float = 0.5) -> DataFrame:
    """Every candidate in the whole texts of ``docs`` (``doc_id``, ``text``, ``path``), judged by the forest.

    Returns ``doc_id``, ``start`` and ``length`` in code points, ``probability``
    and ``secret``. Null and empty texts have no candidates; a null path tells
    nothing. Repeated rows give repeated findings. Without a forest,
    ``probability`` and ``secret`` are null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model.dictionary)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, start, length, features(text, start, length, path, sent.value))
                for doc_id, text, path in batch.itertuples(index=False)
                for start, length in candidates(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "known"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", "path").mapInPandas(found, f"doc_id {kind}, start long, length long, known array<double>")
    if model.forest is None:
        unjudged = {"probability": F.lit(None).cast("double"), "secret": F.lit(None).cast("boolean")}
        return rows.drop("known").withColumns(unjudged)
    judged = model.forest.transform(rows.withColumn("features", array_to_vector("known")))
    return judged.select("doc_id", "start", "length", vector_to_array("probability")[1].alias("probability")).withColumn(
        "secret", F.col("probability") >= threshold
    )
