"""Toxicity as a severity grade, by cumulative-link ordinal regression.

One weight per telling word part is shared by all grades; ordered thresholds
on the weighted sum separate them. The result is the chance of each grade and
the expected severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.sampling import labelled_sample
from notaflow.llm.subwords import REMEMBERED_WORDS, TEXTS_AT_ONCE, Bags, count_words, subword_ids

GRAM_SIZES = (4, 6)
BUCKETS = 1 << 20
#: A word part carries a weight when toxic texts have it at so many times the rate of clean ones,
#: and when chance is so unlikely to explain it (G-test; 30 is once in 20 million word parts).
LEAST_LIFT = 20
LEAST_EVIDENCE = 30
#: Grades of toxic texts; 0 is a clean one.
GRADES = 3


@dataclass
class SeverityModel:
    """Weight of each telling bucket, and the threshold below each grade from 1 up."""

    weights: dict[int, float]
    thresholds: np.ndarray


def _words(text: str) -> list[str]:
    return text.lower().split()


def distinct_texts(texts: list[str | None]) -> list[int]:
    """Numbers of the texts that are not mostly made of lines of earlier ones.

    Copies of a toxic text would make its harmless words look telling.
    """
    seen: set[str] = set()
    kept = []
    for number, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if line.strip()]
        if 2 * sum(len(line) for line in lines if line in seen) < sum(map(len, lines)):
            kept.append(number)
        seen.update(lines)
    return kept


def telling_buckets(bags: Bags, toxic: np.ndarray) -> np.ndarray:
    """Buckets that toxic texts have far more often than clean ones, and not by chance."""
    found = np.zeros((2, BUCKETS))
    cuts = np.searchsorted(bags.doc, np.arange(0, bags.documents + TEXTS_AT_ONCE, TEXTS_AT_ONCE))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        doc, bucket, _ = _entries(bags, begin, end)
        pairs = np.unique(doc.astype(np.int64) * BUCKETS + bucket)
        for side in (0, 1):
            found[side] += np.bincount(pairs[toxic[pairs // BUCKETS] == side] % BUCKETS, minlength=BUCKETS)
    sizes = np.array([[(~toxic).sum()], [toxic.sum()]])
    expected = found.sum(axis=0) * sizes / sizes.sum()
    evidence = 2 * (found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-9))).sum(axis=0)
    lift = (found[1] / sizes[1]) / ((found[0] + 0.5) / (sizes[0] + 0.5))
    return np.flatnonzero((lift >= LEAST_LIFT) & (evidence >= LEAST_EVIDENCE))


def _entries(bags: Bags, begin: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, bucket and count of every feature of the words in the entries from ``begin`` to ``end``."""
    word = bags.word[begin:end]
    grams = np.bincount(bags.gram_word, minlength=len(bags.words))
    first = np.cumsum(grams) - grams
    times = grams[word]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(first[word], times) + within
    return np.repeat(bags.doc[begin:end], times), bags.gram[at], np.repeat(bags.count[begin:end], times)


def severity_grades(bags: Bags, toxic: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Grades for labels that only say toxic or not: toxic texts by their number of telling words, in equal parts."""
    telling = np.isin(bags.gram, buckets)
    hit = np.bincount(bags.gram_word[telling], minlength=len(bags.words)) > 0
    number = np.bincount(bags.doc, bags.count * hit[bags.word], bags.documents)
    cuts = np.quantile(number[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + np.searchsorted(cuts, number, side="left"), 0)


def fit_severity(texts: list[str | None], labels: list[int], steps: int = 1500, penalty: float = 1e-3) -> SeverityModel:
    """Fit shared weights and ordered thresholds to labels: 0 and 1, or grades from 0 to ``GRADES``.

    Clean and toxic texts weigh alike. Weights are never negative, so harmless
    words cannot make up for insults, and the penalty sets those of chance
    finds to zero. Without a toxic example nothing is telling and every text
    is clean.
    """
    thresholds = np.arange(GRADES) * 2.0 + 3.0
    kept = distinct_texts(texts)
    texts, labels = [texts[i] for i in kept], [labels[i] for i in kept]
    toxic = np.array(labels, dtype=int) > 0
    bags = count_words(texts, _words, GRAM_SIZES, BUCKETS)
    buckets = telling_buckets(bags, toxic) if toxic.any() else np.array([], dtype=int)
    if not len(buckets):
        return SeverityModel({}, thresholds)
    grades = np.array(labels) if max(labels) > 1 else severity_grades(bags, toxic, buckets)
    telling = np.isin(bags.gram, buckets)
    doc, gram, count = _entries(replace(bags, gram_word=bags.gram_word[telling], gram=bags.gram[telling]))
    cell, place = np.unique(doc.astype(np.int64) * len(buckets) + np.searchsorted(buckets, gram), return_inverse=True)
    value = np.log1p(np.bincount(place, count))
    doc, column = cell // len(buckets), cell % len(buckets)
    weights = np.zeros(len(buckets))
    speed, speed_cuts = np.full(len(buckets), 1e-6), np.full(GRADES, 1e-6)
    weigh = np.where(toxic, 0.5 / toxic.sum(), 0.5 / max((~toxic).sum(), 1))
    for _ in range(steps):
        total = np.bincount(doc, value * weights[column], bags.documents)
        below = 1 / (1 + np.exp(np.clip(total[:, None] - np.concatenate(([-1e9], thresholds, [1e9])), -500, 500)))
        low, high = below[np.arange(len(grades)), grades], below[np.arange(len(grades)), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slope = np.bincount(column, value * ((1 - high - low) * weigh)[doc], len(weights)) + penalty
        cuts = (
            np.bincount(grades, weigh * low * (1 - low) / chance, GRADES + 1)[1:]
            - np.bincount(grades, weigh * high * (1 - high) / chance, GRADES + 1)[:-1]
        )
        speed = 0.98 * speed + 0.02 * slope**2
        speed_cuts = 0.98 * speed_cuts + 0.02 * cuts**2
        weights = np.maximum(weights - 0.02 * slope / np.sqrt(speed), 0)
        thresholds = np.maximum.accumulate(thresholds - 0.01 * cuts / np.sqrt(speed_cuts))
    return SeverityModel({b: w for b, w in zip(buckets.tolist(), weights.tolist()) if w > 0}, thresholds)


def toxicity(spark: SparkSession, model: SeverityModel, text: Column) -> Column:
    """A struct of ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic`` for a whole text.

    ``toxic`` is true when some grade above 0 is likelier than grade 0. A null
    or empty text has nothing telling in it and is clean.
    """
    sent = spark.sparkContext.broadcast((model.weights, model.thresholds))

    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = sent.value
        telling = np.array(sorted(weights), dtype=np.int64)
        remembered: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            totals = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                some = [_words(text or "") for text in texts[first : first + TEXTS_AT_ONCE]]
                if len(remembered) > REMEMBERED_WORDS:
                    remembered.clear()
                new = list(set().union(*some).difference(remembered))
                word, bucket = subword_ids(new, GRAM_SIZES, BUCKETS)
                remembered.update(dict.fromkeys(new, ()))
                hit = np.isin(bucket, telling)
                for w, b in zip(word[hit].tolist(), bucket[hit].tolist()):
                    remembered[new[w]] += (b,)
                for words in some:
                    found = Counter(b for word in words for b in remembered[word])
                    totals.append(sum(weights[b] * np.log1p(n) for b, n in found.items()))
            above = 1 / (1 + np.exp(np.clip(thresholds - np.array(totals, dtype=float)[:, None], -500, 500)))
            sure = np.ones((len(totals), 1))
            chances = -np.diff(np.concatenate([sure, above, 0 * sure], axis=1), axis=1)
            yield pd.DataFrame(
                {"severity": above.sum(axis=1), "grade": chances.argmax(axis=1).astype("int32"), "toxic": above[:, 0] > 0.5}
            )

    return F.pandas_udf(graded, "severity double, grade int, toxic boolean")(text)


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id`` and the toxicity of every document; repeated rows come back repeated, other columns are ignored."""
    return docs.select("doc_id", toxicity(docs.sparkSession, model, F.col("text")).alias("r")).select("doc_id", "r.*")


def train_severity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> SeverityModel:
    """Fit on about ``per_label`` labelled documents of each value of ``toxic``; unlabelled rows are skipped."""
    sample = labelled_sample(labels.select("doc_id", "toxic"), "doc_id", "toxic", per_label)
    # The sample holds about twice ``per_label`` ids, so it fits every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()
    return fit_severity([r["text"] for r in rows], [r["toxic"] for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_toxicity(docs, train_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
