"""Hard negatives for contrastive training: near an anchor, but less so than its positives.

Anchors are compared with all rows tile by tile. A tile's inner products come
from Strassen's multiplication of whole numbers, so they are exact. From each
tile only a few best rows per anchor go on: a first pass merges them into the
anchor's positives, a second into the best rows of each positive's score window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.llm.blocks import against_all, best_rows, matrix, whole_vectors
from notaflow.session import materialize

#: Below this many rows or columns, a matrix is multiplied the plain way.
PLAIN = 16
#: Candidates multiplied at a time.
SLICE_ROWS = 4096
NOTHING = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two whole-number matrices, by seven products of their quarters instead of eight."""
    if min(*a.shape, b.shape[1]) <= PLAIN:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(m, [(0, n % 2) for n in m.shape]) if any(n % 2 for n in m.shape) else m for m in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22)
    lower, upper = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    right, left = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out = np.empty((a.shape[0], b.shape[1]), dtype=a.dtype)
    (c11, c12), (c21, c22) = (np.hsplit(half, 2) for half in np.vsplit(out, 2))
    c11[:] = both + left - upper + strassen(a12 - a22, b21 + b22)
    c12[:] = right + upper
    c21[:] = lower + left
    c22[:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


@dataclass
class Heaps:
    """For each of several searches the best ``size`` rows so far; more rows and other heaps can be merged in."""

    size: int
    search: np.ndarray
    score: np.ndarray
    row: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Heaps:
        return cls(size, *(np.zeros(0, dtype=np.int64) for _ in range(3)))

    def merge(self, other: Heaps) -> Heaps:
        """Best rows of both; of equal scores the smallest row is better."""
        search, score, row = (np.concatenate((getattr(self, c), getattr(other, c))) for c in ("search", "score", "row"))
        order = np.lexsort((row, -score, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        stay = order[place < self.size]
        return Heaps(self.size, search[place < self.size], score[stay], row[stay])

    def push(self, scores: np.ndarray, allowed: np.ndarray, rows: np.ndarray) -> Heaps:
        """Merge in the ``allowed`` ones of ``scores``, a line for each search and a column for each of ``rows``."""
        held = np.where(allowed, scores, NOTHING)
        if len(rows) > self.size:
            least = np.partition(held, -self.size, axis=1)[:, [-self.size]]
            allowed = allowed & (held >= least)
        search, column = np.nonzero(allowed)
        return self.merge(Heaps(self.size, search, scores[search, column], rows[column]))


def _scores(tile: pd.DataFrame, block: pd.DataFrame):
    """Slices of ``block``, each with the anchors' inner products with its rows."""
    width = max(max(map(len, side["vector"]), default=0) for side in (tile, block))
    anchors = matrix(tile["vector"], width)
    for at in range(0, len(block), SLICE_ROWS):
        part = block.iloc[at : at + SLICE_ROWS]
        yield part["vec_id"].to_numpy(), part["label"].to_numpy(), strassen(anchors, matrix(part["vector"], width).T)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels within a score window.

    ``vectors`` has ``vec_id`` (long), ``embedding`` and ``label`` (int); other
    columns are ignored. Components are multiplied by ``scale`` and rounded
    down, and scores are inner products of these. A negative's score lies
    between the two percentages ``window`` of the positive's score. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id.

    Rows without id, label or vector, or with null or non-finite components,
    take no part, and neither do rows that repeat an id, except the least of
    them. Shorter vectors count as filled up with zeros. An anchor without
    positives, or a positive without rows in its window, gives no rows.
    """
    labelled = vectors.select("vec_id", "label", "embedding").where("label is not null")
    rows = materialize(whole_vectors(labelled, "embedding", scale), "vectors")
    anchors = rows.where(is_anchor)

    def same_label(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        best, ids, labels = Heaps.empty(positives), tile["vec_id"].to_numpy(), tile["label"].to_numpy()
        for others, other_labels, scores in _scores(tile, block):
            best = best.push(scores, (labels[:, None] == other_labels) & (ids[:, None] != others), others)
        return pd.DataFrame({"anchor_id": ids[best.search], "positive_id": best.row, "positive_score": best.score})

    found = against_all(anchors, rows, same_label, "anchor_id long, positive_id long, positive_score long")
    nearest = best_rows(found, ["anchor_id"], "positive_score", "positive_id", positives)
    # At most ``positives`` entries for each anchor.
    pairs = nearest.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores"))
    served = materialize(anchors.join(pairs.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")
    low, high = window

    def other_label(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
        places = [np.flatnonzero([len(found) > n for found in tile["ids"]]) for n in range(positives)]
        wanted = [np.array([tile["scores"][a][n] for a in at], dtype=np.int64) for n, at in enumerate(places)]
        best = [Heaps.empty(negatives) for _ in places]
        for others, other_labels, scores in _scores(tile, block):
            differs = labels[:, None] != other_labels
            for n, at in enumerate(places):
                positive, hundredfold = wanted[n][:, None], 100 * scores[at]
                inside = (low * positive <= hundredfold) & (hundredfold <= high * positive)
                best[n] = best[n].push(scores[at], differs[at] & inside, others)
        return pd.concat(
            pd.DataFrame({
                "anchor_id": ids[at[b.search]],
                "positive_id": np.array([tile["ids"][a][n] for a in at], dtype=np.int64)[b.search],
                "positive_score": wanted[n][b.search],
                "negative_id": b.row,
                "negative_score": b.score,
            })
            for n, (at, b) in enumerate(zip(places, best))
        )

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = best_rows(against_all(served, rows, other_label, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
