"""Packing tokenised documents into sequences, sources mixed evenly all the way.

Documents are dealt into groups of a few hundred sequences. Within a group
every source is a queue, served by deficit round-robin: each window credits a
source with its share of the tokens, and takes as many as the credit covers,
wherever that cuts a document; the next window goes on there. What a source is
owed or has had in advance carries over from window to window, and from one
group to the next, where it follows from the groups' token totals, so groups
are packed at the same time.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.session import materialize

SEQUENCE_TOKENS = 4096
#: Tokens that are packed together in one task, on average.
GROUP_TOKENS = 2_000_000
#: Tokens of a source that are served together, unless it has no more.
QUANTUM = 64
#: Part of a window by which a group makes up for what earlier groups gave a source too much or too little.
PAID_BACK = 0.02
#: How the tokenizer file splits texts into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that all libraries class alike, whichever version of Unicode they follow.
SETTLED = (
    r"\x00-\x1b\x20-\u0557\u0590-\u088e\u0900-\u0c5b\u0d00-\u1c88\u1d00-\u208e"
    r"\u20a0-\ua7ca\uac00-\uffff\U0001f000-\U0001faff\U00020000-\U0002b738"
)
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + place): byte for place, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}


class WordTokenizer:
    """Token ids of texts for a byte-pair tokenizer file that marks word ends.

    ``tiktoken`` applies the file's merges, with the same ids as ``tokenizers``
    in less than half the time: a space after each word stands for its end.
    Texts with special tokens or with characters outside ``SETTLED`` go through
    ``tokenizers`` itself, and so does everything if the file splits texts otherwise.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._merges = None
        if json.dumps(WORD_PATTERN) in json.dumps(content["pre_tokenizer"]):
            ranks = {token_bytes(token): rank for token, rank in content["model"]["vocab"].items()}
            self._merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._special = [token["content"] for token in content["added_tokens"]]
        # Letters stay together by themselves; everything else is set apart.
        self._apart = regex.compile(WORD_PATTERN.replace(r"[\p{L}]+|", ""))
        self._unsettled = regex.compile(f"[^{SETTLED}]")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self._merges is None or self._unsettled.search(text) or any(token in text for token in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            # A sigma at a word's end has a lower case of its own, which the tokenizer doesn't use.
            lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            words = self._apart.sub(r" \g<0> ", lower).split()
            ids = self._merges.encode_ordinary(" ".join([*words, ""]))
        return np.array(ids, dtype="<u4").tobytes()


def token_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for, its word end as a space."""
    word = token.removesuffix("</w>")
    return bytes(BYTE_LETTERS[letter] for letter in word) + b" " * (word != token)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source``, ``tokens`` (count) and ``ids`` of every whole text, ``end_id`` added at its end.

    ``tokenizer`` is a file name in the folder that the environment variable
    TOKENIZER_DIR names on every host, or a full path.
    """

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordTokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        end = np.array([end_id], dtype="<u4").tobytes()
        for texts in batches:
            yield pd.Series([words.encode(text or "") + end for text in texts], dtype=object)

    ids = F.pandas_udf(encoded, "binary")
    found = docs.select("doc_id", "source", ids("text").alias("ids"))
    return found.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("tokens"), "ids")


def fill_windows(lengths: np.ndarray, tokens: np.ndarray, owed: np.ndarray) -> np.ndarray:
    """Tokens that each window (line) takes from each source (column), by deficit round-robin.

    ``lengths`` of the windows add up to all ``tokens`` of the sources. A
    window credits each source with its part of them. ``owed`` is the credit
    at the start. A source is served once its credit reaches ``QUANTUM``, so
    windows aren't filled with crumbs of very many small sources.
    """
    rate, credit, left = tokens / max(tokens.sum(), 1), owed.astype(float), tokens.copy()
    taken = np.zeros((len(lengths), len(tokens)), dtype=np.int64)
    for window, length in zip(taken, lengths):
        credit += rate * length
        covered = np.minimum(np.floor(credit), left)
        window[:] = np.where(credit >= np.minimum(QUANTUM, left), np.maximum(covered, 0), 0)
        surplus = int(window.sum() - length)
        while surplus:
            # The least creditor gives back what is too much, the greatest one fills what is free.
            rest = np.where(window > 0 if surplus > 0 else left > window, credit - window, np.inf if surplus > 0 else -np.inf)
            source = int(rest.argmin() if surplus > 0 else rest.argmax())
            change = min(surplus, int(window[source])) if surplus > 0 else -min(-surplus, QUANTUM, int(left[source] - window[source]))
            window[source] -= change
            surplus -= change
        credit -= window
        left -= window
    return taken


def sequence_ends(total: int, length: int) -> np.ndarray:
    """Where sequences end: full ones, then the rest as powers of two, so that nothing is padded."""
    rest = [1 << bit for bit in reversed(range(length.bit_length())) if total % length >> bit & 1]
    return np.cumsum([length] * (total // length) + rest)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``source``, ``text``) into sequences of at most ``length`` tokens.

    Returns the pieces: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each token is in exactly one
    piece. Null and empty texts are documents of the end id alone. Repeated
    rows are packed each; a null ``doc_id`` or ``source`` is a value like any
    other, and other columns are ignored. Each window holds the sources in
    about the proportions of all tokens.
    """
    tokenized = materialize(tokenize(docs, tokenizer, end_id), "tokens")
    total = tokenized.agg(F.sum("tokens")).first()[0] or 0
    groups = total // group_tokens + 1
    dealt = tokenized.withColumn("group", F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(groups)))

    sums = dealt.groupBy("group", "source").agg(F.sum("tokens").alias("tokens"))
    # Every source in every group, so that credits carry over groups without it.
    names = sums.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    sizes = sums.groupBy("group").agg(F.sum("tokens").alias("group_tokens"))
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sequences = F.expr(f"group_tokens div {length}") + F.bit_count(F.expr(f"group_tokens % {length}"))
    sizes = sizes.select(
        "group",
        F.coalesce(F.sum("group_tokens").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(sequences).over(earlier), F.lit(0)).alias("first_sequence"),
    )
    served = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("source_tokens") / F.lit(max(total, 1))  # of each source in all tokens
    plan = (
        sums.withColumn("served", F.coalesce(F.sum("tokens").over(served), F.lit(0)))
        .join(names.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .join(sizes, "group")
        .select("group", "source", (share * F.col("before") - F.col("served")).alias("owed"), "first_sequence")
    )

    plan = materialize(plan, "credits")

    def packed(rows: pd.DataFrame, credits: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "tokens"], kind="stable").reset_index(drop=True)
        place = {name if isinstance(name, str) else None: i for i, name in enumerate(credits["source"])}
        source = np.array([place[name if isinstance(name, str) else None] for name in rows["source"]])
        tokens, ids = rows["tokens"].to_numpy(), rows["ids"].to_numpy()
        ends = sequence_ends(int(tokens.sum()), length)
        totals = np.bincount(source, weights=tokens, minlength=len(credits)).astype(np.int64)
        most_owed = length * PAID_BACK
        taken = fill_windows(np.diff(ends, prepend=0), totals, credits["owed"].clip(-most_owed, most_owed).to_numpy())
        offsets = np.cumsum(taken, axis=1) - taken
        pieces = []
        for number in np.flatnonzero(totals):
            own, windows = np.flatnonzero(source == number), np.flatnonzero(taken[:, number])
            document_ends, part_ends = np.cumsum(tokens[own]), np.cumsum(taken[windows, number])
            cuts = np.union1d(document_ends, part_ends)
            begins = np.concatenate(([0], cuts[:-1]))
            row, window = own[np.searchsorted(document_ends, cuts)], windows[np.searchsorted(part_ends, cuts)]
            start = begins - (document_ends - tokens[own])[np.searchsorted(document_ends, cuts)]
            before = (part_ends - taken[windows, number])[np.searchsorted(part_ends, cuts)]
            pieces.append(np.column_stack((row, start, cuts - begins, window, offsets[window, number] + begins - before)))
        row, start, size, window, offset = np.concatenate(pieces).T
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy()[row],
                "start": start,
                "length": size,
                "ids": [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row, start, size)],
                "doc_tokens": tokens[row],
                "sequence_id": credits["first_sequence"].iloc[0] + window,
                "offset": offset,
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return dealt.groupBy("group").cogroup(plan.groupBy("group")).applyInPandas(packed, schema)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with the CRC-32 of its ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
