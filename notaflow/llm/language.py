"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, logistic
regression on character n-grams, predicts that bit from a text; the language
whose codeword costs the predicted margins the least loss is chosen. A single
wrong bit does not change the choice, and two codewords that cost nearly the
same mark the text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.sampling import held_out_fold, labelled_sample
from notaflow.llm.subwords import TEXTS_AT_ONCE, WordScores, count_words, subword_ids, sum_rows

GRAM_SIZES = (1, 4)
BUCKETS = 1 << 16
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, their codewords (-1 and 1) and a linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 per class: all distinct splits of up to 7 classes, else random ones."""
    if classes <= 7:
        splits = range(1, 1 << max(classes - 1, 0))
        return np.array([[1 if c and s >> (c - 1) & 1 else -1 for s in splits] for c in range(classes)]).reshape(classes, len(splits))
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(15 * np.log2(classes)))
    drawn = [rng.choice([-1, 1], size=(classes, bits)) for _ in range(50)]
    return max(drawn, key=lambda c: (c @ c.T - 2 * bits * np.eye(classes)).max() * -1)


def fit_languages(texts: list[str | None], languages: list[str], steps: int = 30, penalty: float = 1e-4) -> LanguageModel:
    """Fit the bit classifiers by gradient steps on the labelled texts, classes weighted alike."""
    known = sorted(set(languages))
    codes = codewords(len(known))
    weights, bias = np.zeros((BUCKETS, codes.shape[1])), np.zeros(codes.shape[1])
    if codes.shape[1]:
        label = np.array([known.index(v) for v in languages])
        bags = count_words(texts, _words, GRAM_SIZES, BUCKETS)
        share = bags.count / np.maximum(np.bincount(bags.doc, bags.count, bags.documents), 1)[bags.doc]
        balance = (1 / np.bincount(label))[label] / len(known)
        target = codes[label]
        speed, speed_bias = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
        for _ in range(steps):
            word = sum_rows(bags.gram_word, weights[bags.gram], len(bags.words))
            margin = bias + sum_rows(bags.doc, share[:, None] * word[bags.word], bags.documents)
            pull = -target / (1 + np.exp(np.clip(target * margin, -50, 50))) * balance[:, None]
            down = sum_rows(bags.word, share[:, None] * pull[bags.doc], len(bags.words))
            slope = sum_rows(bags.gram, down[bags.gram_word], BUCKETS) + penalty * weights / BUCKETS
            speed += slope**2
            speed_bias += pull.sum(axis=0) ** 2
            weights -= 0.5 * slope / np.sqrt(speed)
            bias -= 0.1 * pull.sum(axis=0) / np.sqrt(speed_bias)
    return LanguageModel(known, codes, weights, bias)


def _words(text: str) -> list[str]:
    return text.lower().split()


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[str, float, bool]:
    """Language with the least loss, its score from 0 to 1, and whether a second one is nearly as close.

    A bit's loss counts by how sure its classifier is.
    """
    sure = np.abs(np.tanh(margins / 2))
    weight = sure / sure.sum() if sure.sum() else np.full(len(margins), 1 / max(len(margins), 1))
    losses = (np.log1p(np.exp(-np.clip(model.codes * margins, -50, 50))) * weight).sum(axis=1)
    odds = np.exp(-len(margins) * (losses - losses.min()))
    odds /= odds.sum()
    order = np.argsort(-odds, kind="stable")
    ambiguous = len(order) > 1 and odds[order[0]] < 2 * odds[order[1]]
    return model.languages[order[0]], float(odds[order[0]]), bool(ambiguous)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``doc_id`` for every whole text.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text when the model has learned no language. Repeated rows come back
    repeated; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = LanguageModel(**sent.value)
        width = len(m.bias)

        def scored(words: list[str]) -> np.ndarray:
            word, bucket = subword_ids(words, GRAM_SIZES, BUCKETS)
            return sum_rows(word, m.weights[bucket], len(words)) if width else np.zeros((len(words), 0))

        remembered = WordScores(scored, width)
        for texts in batches:
            rows = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                some = [t if m.languages and t and any(map(str.isalpha, t)) else "" for t in texts[first : first + TEXTS_AT_ONCE]]
                words = [_words(t) for t in some]
                for total, w in zip(remembered.totals(words), words):
                    rows.append(decode(m, m.bias + total / len(w)) if w else (UNDETERMINED, 0.0, True))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    judged = F.pandas_udf(identified, "lang_pred string, score double, ambiguous boolean")
    return docs.select("doc_id", judged("text").alias("r")).select("doc_id", "r.*")


def train_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on about ``per_language`` documents of each value of ``lang``; rows without a language are skipped."""
    sample = labelled_sample(docs.select("doc_id", "lang", "text"), "doc_id", "lang", per_language)
    rows = sample.where("text is not null").select("text", "lang").collect()
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = held_out_fold(F.col("doc_id"), 4) == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
