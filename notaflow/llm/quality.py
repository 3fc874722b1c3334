"""Document quality from supervised subword embeddings.

Words and their character n-grams have learned vectors, kept in hashed
buckets. A word is the mean of its vectors and a document the mean of its
words; a softmax layer turns that mean into the odds of good quality. Vectors
and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.sampling import held_out_fold, labelled_sample
from notaflow.llm.subwords import TEXTS_AT_ONCE, WordScores, count_words, subword_ids, sum_rows

GRAM_SIZES = (3, 5)
BUCKETS = 1 << 16
DIMENSIONS = 12
#: Stands for a word that repeats the one before it, so that runs of a word have a vector of their own.
AGAIN = "\x00"
#: Score from which a document counts as good.
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    """Subword vectors and the softmax layer over the two labels (0 poor, 1 good)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def _words(text: str | None) -> list[str]:
    words = (text or "").split()
    return words[:1] + [AGAIN if word == before else word for before, word in zip(words, words[1:])]


def fit_quality(
    texts: list[str | None], labels: list[int], epochs: int = 12, batch: int = 50, rate: float = 0.5, seed: int = 11
) -> QualityModel:
    """Train on labelled texts; the two labels weigh as they occur. Without texts every score is 0.5."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    if not texts:
        return QualityModel(vectors, layer, bias)
    bags = count_words(texts, _words, GRAM_SIZES, BUCKETS)
    truth = np.eye(2)[np.array(labels)]
    share = bags.count / np.maximum(np.bincount(bags.doc, bags.count, bags.documents), 1)[bags.doc]
    grams = np.bincount(bags.gram_word, minlength=len(bags.words))
    first_gram, first_entry = np.concatenate(([0], np.cumsum(grams))), np.searchsorted(bags.doc, np.arange(len(texts) + 1))
    speed = np.full(BUCKETS, 1e-6)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for docs in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            entries = np.concatenate([np.arange(first_entry[d], first_entry[d + 1]) for d in docs])
            if not len(entries):
                continue
            row = np.repeat(np.arange(len(docs)), first_entry[docs + 1] - first_entry[docs])
            words, word = np.unique(bags.word[entries], return_inverse=True)
            of_word = np.repeat(np.arange(len(words)), grams[words])
            gram = bags.gram[np.concatenate([np.arange(first_gram[w], first_gram[w + 1]) for w in words])]
            weight = (1 / grams[words])[of_word]
            word_vectors = sum_rows(of_word, vectors[gram] * weight[:, None], len(words))
            hidden = sum_rows(row, word_vectors[word] * share[entries][:, None], len(docs))
            odds = hidden @ layer + bias
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            miss = odds / odds.sum(axis=1, keepdims=True) - truth[docs]
            back = miss @ layer.T
            layer -= step * hidden.T @ miss / len(docs) * 10
            bias -= step * miss.mean(axis=0)
            down = sum_rows(word, back[row] * share[entries][:, None], len(words))
            slope = sum_rows(gram, down[of_word] * weight[:, None], BUCKETS)
            speed += (slope**2).mean(axis=1)
            vectors -= step * 0.2 * slope / np.sqrt(speed)[:, None]
    return QualityModel(vectors, layer, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null or empty text has no words and gets the score of the bias alone.
    Repeated rows come back repeated; other columns are ignored.
    """
    # Of two labels only the difference counts: one number per subword.
    worth = model.vectors @ (model.layer[:, 1] - model.layer[:, 0])
    sent = docs.sparkSession.sparkContext.broadcast((worth, float(model.bias[1] - model.bias[0])))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worths, bias = sent.value

        def scored(words: list[str]) -> np.ndarray:
            word, bucket = subword_ids(words, GRAM_SIZES, BUCKETS)
            return (np.bincount(word, worths[bucket], len(words)) / np.bincount(word, minlength=len(words)))[:, None]

        remembered = WordScores(scored, 1)
        for texts in batches:
            margins = [np.zeros(0)]
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                words = [_words(text) for text in texts[first : first + TEXTS_AT_ONCE]]
                margins.append(remembered.totals(words)[:, 0] / np.maximum([len(w) for w in words], 1))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(margins) + bias, -500, 500))))

    score = F.pandas_udf(scores, "double")
    return docs.select("doc_id", score("text").alias("score"))


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Fit on about ``per_label`` labelled documents of each ``quality``; unlabelled rows are skipped."""
    sample = labelled_sample(labels.select("doc_id", "quality"), "doc_id", "quality", per_label)
    # The sample holds about twice ``per_label`` ids, so it fits every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()
    return fit_quality([r["text"] for r in rows], [r["quality"] for r in rows])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality(docs, labels.where(held_out_fold(F.col("doc_id"), 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (held_out_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
