"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint has 64 bits. To find pairs within ``max_bits``, it is cut into
``max_bits + 1`` segments arranged in a ring. By the pigeonring principle a
pair within the limit has a segment from which every chain of consecutive
segments stays within its share of the limit: no difference in the first
segment, at most one in the first two, at most two in the first three, and so
on. The first two segments of such a chain are the key that brings candidates
together; the longer chains prune them before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.components import connected_components
from notaflow.session import materialize

BITS = 64
#: Shingles hashed at a time, so that a very long text needs no more memory.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints compared in one piece; larger groups are split into pairs of such blocks.
BLOCK_ROWS = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), SHINGLES_AT_ONCE):
        spans = zip(first[at : at + SHINGLES_AT_ONCE], last[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of the lower-cased (A-Z) words of ``text``, over shingles of ``shingle_words``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` that can be reached (the document's own when it has no
    near duplicate), and ``row``, a hash that tells rows with one id apart. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows come back repeated, each grouped by its own
    text. A row without ``doc_id`` gets its fingerprint and no group.
    """
    prints = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints"
    )
    # Equal fingerprints are one node, named by its smallest document.
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = _links(nodes.select("fingerprint"), max_bits)
    # Stored tables are compressed, so their rows may not fit the driver: joins merge, and none is broadcast.
    ends = links.join(nodes.select(F.col("fingerprint").alias("x"), F.col("node").alias("a")).hint("merge"), "x").join(
        nodes.select(F.col("fingerprint").alias("y"), F.col("node").alias("b")).hint("merge"), "y"
    )
    components = connected_components(ends.select("a", "b"))
    groups = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    # Stored, so that the join deals both sides anew and can split a fingerprint with very many documents.
    found = prints.join(materialize(groups, "groups").hint("merge"), "fingerprint", "left")
    return found.select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), "row"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller ``doc_id``.

    Rows without ``doc_id`` stay, and so do exact repeats of a row that stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__id"), F.col("row").alias("__row"))
    same = (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__row"))
    return docs.join(extra.hint("merge"), same, "left_anti")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment of the ring."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _ring_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys of a fingerprint: (chain start and its first two segments, exact or not).

    Of two fingerprints whose second segments differ in one bit, the one with
    a 0 there also takes the other's key, so only zeros are flipped.
    """
    segments = _segments(max_bits)
    keys = []
    for i, (low, width) in enumerate(segments):
        next_low, next_width = segments[(i + 1) % len(segments)]
        first = F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << width) - 1)
        second = F.shiftrightunsigned(fingerprint, next_low).bitwiseAND((1 << next_width) - 1)
        key = F.struct(F.lit(i).alias("start"), F.shiftleft(first, 32).bitwiseOR(second).alias("bits"), F.lit(True).alias("own"))
        keys.append(key)
        for bit in range(next_width):
            flipped = F.struct(
                F.lit(i).alias("start"),
                F.shiftleft(first, 32).bitwiseOR(second).bitwiseOR(F.lit(1 << bit).cast("long")).alias("bits"),
                F.lit(False).alias("own"),
            )
            keys.append(F.when(second.bitwiseAND(1 << bit) == 0, flipped))
    return F.array_compact(F.array(*keys))


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``x``, ``y`` of distinct fingerprints that join all those within ``max_bits`` bits.

    A group of mutually close fingerprints gets the links of a spanning tree,
    not all its pairs.
    """
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("x"), F.col("fingerprint").alias("y")).where("false")
    keyed = prints.select("fingerprint", F.explode(_ring_keys(F.col("fingerprint"), max_bits)).alias("k")).select(
        "k.start", "k.bits", "k.own", "fingerprint"
    )
    met = keyed.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")).where("n > 1 and own")
    # Both sides have many keys for each fingerprint, far more than Spark expects from the stored table: neither may be broadcast.
    candidates = keyed.drop("own").join(met.select("start", "bits", "n").hint("merge"), ["start", "bits"])
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    paired = candidates.withColumn("own_block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    paired = paired.select(
        "start", "bits", F.least("own_block", "other").alias("low"), F.greatest("own_block", "other").alias("high"), "fingerprint"
    )
    group = ["start", "bits", "low", "high"]
    masks = [((1 << width) - 1) << low for low, width in _segments(max_bits)]

    def spanning(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cuts = _group_starts(batch[group].to_numpy())
            yield _tree_links(batch.iloc[: cuts[-1]], cuts, masks, max_bits)
            rest = batch.iloc[cuts[-1] :]
        if rest is not None:
            yield _tree_links(rest, np.array([0, len(rest)]), masks, max_bits)

    spread = paired.repartition(*group).sortWithinPartitions(*group)
    return spread.mapInPandas(spanning, "x long, y long").distinct()


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Row numbers where a new key begins; the first is 0."""
    return np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1))


def _tree_links(rows: pd.DataFrame, cuts: np.ndarray, masks: list[int], max_bits: int) -> pd.DataFrame:
    """Links between the close fingerprints of each group of ``rows``; groups begin at ``cuts``."""
    prints, starts = rows["fingerprint"].to_numpy(), rows["start"].to_numpy()
    x: list[int] = []
    y: list[int] = []
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rest = np.unique(prints[begin:end])
        ring = np.roll(np.array(masks, dtype=np.uint64), -int(starts[begin])) if len(rest) > 1 else None
        reached: list[int] = []
        while len(rest):
            if not reached:
                reached, rest = [int(rest[0])], rest[1:]
            one = reached.pop()
            near = _close(np.int64(one) ^ rest, ring, max_bits)
            found = rest[near].tolist()
            x += [one] * len(found)
            y += found
            reached += found
            rest = rest[~near]
    return pd.DataFrame({"x": np.array(x, dtype="int64"), "y": np.array(y, dtype="int64")})


def _close(differing: np.ndarray, ring: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences stay within the share of every chain from the ring's first segment, and within the limit."""
    bits = differing.view(np.uint64)
    passed = np.ones(len(bits), dtype=bool)
    chain = np.uint64(0)
    for length, mask in enumerate(ring, start=1):
        chain |= mask
        passed &= np.bitwise_count(bits & chain) <= length * max_bits // len(ring)
    return passed & (np.bitwise_count(bits) <= max_bits)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document, four-word shingles, four bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
