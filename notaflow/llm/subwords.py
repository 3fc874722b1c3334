"""Hashed word and character n-gram features, shared by the text classifiers.

The models are linear in a word's features, so a word's contribution to a
score is worked out once and remembered while a task reads its documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

#: Remembered words per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 250_000
#: Texts that are looked up together.
TEXTS_AT_ONCE = 200
#: Mixes the character codes of an n-gram.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def subword_ids(words: Sequence[str], sizes: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of ``words``: for each one the number of its word, and its bucket.

    A word has one feature for itself and one for every character n-gram,
    word ends marked. ``words`` have no white space in them.
    """
    marked = "".join(f"<{word}>\n" for word in words).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(marked, dtype="<u4").astype(np.uint64)
    breaks = codes == ord("\n")
    word = np.cumsum(breaks) - breaks
    owners = [np.arange(len(words))]
    found = [np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words], dtype=np.uint64)]
    mixed, crossed = codes.copy(), breaks.copy()
    for size in range(1, sizes[1] + 1):
        if size > 1:
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(31))) * FACTOR + codes[size - 1 :]
            crossed = crossed[:-1] | breaks[size - 1 :]
        if size >= sizes[0]:
            whole = ~crossed
            owners.append(word[: len(mixed)][whole])
            found.append((mixed[whole] * FACTOR) >> np.uint64(24))
    return np.concatenate(owners), (np.concatenate(found) % np.uint64(buckets)).astype(np.int64)


@dataclass
class Bags:
    """Documents as counted words, and words as feature buckets (both in coordinate form, sorted)."""

    documents: int
    words: list[str]
    doc: np.ndarray  # document of each entry
    word: np.ndarray  # word of each entry
    count: np.ndarray  # times the word occurs there
    gram_word: np.ndarray  # word of each feature
    gram: np.ndarray  # bucket of each feature


def count_words(
    texts: Sequence[str | None],
    split: Callable[[str], list[str]],
    sizes: tuple[int, int],
    buckets: int,
    least_documents: int = 2,
) -> Bags:
    """Count the words of training texts; words of fewer than ``least_documents`` texts are left out."""
    index: dict[str, int] = {}
    parts = []
    for d, text in enumerate(texts):
        counted = Counter(split(text or ""))
        ids = [index.setdefault(w, len(index)) for w in counted]
        parts.append(np.array([[d] * len(ids), ids, list(counted.values())], dtype=np.int32))
    doc, word, count = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), dtype=np.int32)
    kept = np.bincount(word, minlength=len(index)) >= least_documents
    words = [w for w, k in zip(index, kept.tolist()) if k]
    entries = kept[word]
    gram_word, gram = subword_ids(words, sizes, buckets)
    order = np.argsort(gram_word, kind="stable")
    return Bags(
        documents=len(texts),
        words=words,
        doc=doc[entries],
        word=(np.cumsum(kept) - 1)[word[entries]],
        count=count[entries],
        gram_word=gram_word[order],
        gram=gram[order],
    )


def sum_rows(target: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum the rows of ``values`` into ``rows`` rows, by ``target``."""
    return np.stack([np.bincount(target, values[:, j], rows) for j in range(values.shape[1])], axis=1)


class WordScores:
    """Sums up what the words of texts contribute, and remembers each word's part."""

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int) -> None:
        """``score`` gives a row of ``width`` numbers for each of some words."""
        self._score, self._width = score, width
        self._start()

    def _start(self) -> None:
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1 << 16, self._width))

    def totals(self, texts: Sequence[list[str]]) -> np.ndarray:
        """A row per text: the sum over its words, repeats included."""
        out = np.zeros((len(texts), self._width))
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[first : first + TEXTS_AT_ONCE]
            if len(self._rows) > REMEMBERED_WORDS:
                self._start()
            self._learn(list(set().union(*some).difference(self._rows)))
            for at, words in enumerate(some, start=first):
                out[at] = self._table[[self._rows[w] for w in words]].sum(axis=0)
        return out

    def _learn(self, new: list[str]) -> None:
        known = len(self._rows)
        while known + len(new) > len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        if new:
            self._table[known : known + len(new)] = self._score(new)
            self._rows.update(zip(new, range(known, known + len(new))))
