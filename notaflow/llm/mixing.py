"""Mixing sources of a corpus to target weights.

The words of every source are laid end to end and cut into blocks of a fixed
length. The mixture is a row of slots, divided into output shards; each shard
draws how many of its slots go to each source from a multinomial over what is
left of the sources' totals, so the totals come out as planned. A source's
slots run through its blocks in a pseudorandom order, again and again in a new
one when the source is used more than once, and blocks join their slots by
index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.operators.joins import bounded_broadcast
from notaflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
#: Documents that are put in order together when a source's words are laid end to end.
BIN_DOCUMENTS = 1_000
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words that the mixture should take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the ``weights`` in turn and share the sum of all sizes. None gets
    more than ``most_repeats`` times its size; what it leaves is shared by the
    others. Adds ``source_id`` (that order), ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    ranked = totals.withColumn("source_id", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(cycle, F.col("source_id") % len(weights))
    )
    # Filling by weight, sources reach their limit in the order of limit over weight. The level
    # that the rest then share is highest where exactly the right ones are at their limit.
    limit = F.col("source_size") * most_repeats
    filling = Window.orderBy(limit / F.col("weight"), "source_id")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", left / open_weight)
    return levelled.select(
        "source", "source_id", "source_size", F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def _row_key() -> Column:
    """Tells apart rows that repeat an id."""
    return F.xxhash64("source", "text")


def _word_offsets(sized: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source before each document.

    A source is put in order in bins of bounded size, so a source with a third
    of all documents is still spread over many tasks.
    """
    bins = sized.count() // BIN_DOCUMENTS + 1
    binned = sized.withColumn("bin", F.pmod(F.xxhash64("doc_id", "row"), F.lit(bins)))
    before = Window.partitionBy("source_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    first = binned.groupBy("source_id", "bin").agg(F.sum("size").alias("words"))
    first = first.select("source_id", "bin", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bin_start"))
    inside = Window.partitionBy("source_id", "bin").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bin_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return binned.join(first, ["source_id", "bin"]).withColumn("start", start).drop("bin", "bin_start")


def shard_counts(totals: np.ndarray, shard: int, shards: int, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots per source in the shards before ``shard``, and in it.

    The slots of a range of shards are divided between its halves by a
    multinomial draw, as far as each source has slots left. Every task draws
    the same numbers for the same range, so shards agree without meeting.
    """
    low, high, here = 0, shards, totals.astype(np.int64)
    before = np.zeros_like(here)
    while high - low > 1:
        middle = (low + high) // 2
        wanted = min((middle - low) * size, int(here.sum()))
        rng = np.random.default_rng([seed, low, high])
        left = np.zeros_like(here)
        while missing := wanted - int(left.sum()):
            open_slots = here - left
            left = np.minimum(left + rng.multinomial(missing, open_slots / open_slots.sum()), here)
        if shard < middle:
            high, here = middle, left
        else:
            low, here, before = middle, here - left, before + left
    return before, here


def permuted(index: np.ndarray, length: int, key: list[int]) -> np.ndarray:
    """Place of each index from 0 to ``length - 1`` in a pseudorandom order that ``key`` fixes.

    A four-round Feistel network shuffles the next larger power of four;
    indexes that leave the range go round again until they are back in it.
    """
    half = max(1, (max(length - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    rounds = np.random.default_rng(key).integers(1, 1 << 62, size=4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    outside = np.ones(len(out), dtype=bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for factor in rounds:
            mixed = (right + np.uint64(1)) * factor
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * factor >> np.uint64(33) & mask)
        out[outside] = left << np.uint64(half) | right
        outside = out >= length
    return out.astype(np.int64)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns two tables. The first has a row per document: ``doc_id``,
    ``row`` (a hash of source and text), ``source``, ``size`` in words, ``source_size``
    and ``target``. The second is the mixture: for every ``shard`` and ``slot``
    the pieces that fill it, as ``doc_id``, ``row``, ``first_word`` and
    ``words``. A null or empty text has no words and takes no part. Rows that
    repeat an id are told apart by source and text; exact repeats count as one
    document. The same input gives the same mixture.
    """
    counted = docs.select(
        "doc_id", "source", _row_key().alias("row"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    counted = materialize(counted.distinct(), "sizes")
    targets = materialize(source_targets(counted, weights, most_repeats), "targets")
    small = bounded_broadcast(targets.withColumnRenamed("source", "name"))
    sized = counted.join(small, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").select(
        "source_id", blocks.alias("blocks"), F.round(F.col("target") * blocks / F.col("source_size")).cast("long").alias("slots")
    )
    # One row per source.
    sources = plan.orderBy("source_id").collect()
    ids, lengths, slots = (np.array([r[c] for r in sources], dtype=np.int64) for c in ("source_id", "blocks", "slots"))
    shards = max(1, -(-int(slots.sum()) // SHARD_BLOCKS))

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, here = shard_counts(slots, int(shard), shards, SHARD_BLOCKS, seed)
                order = np.random.default_rng([seed, int(shard)]).permutation(int(here.sum()))
                for source, length, first, taken in zip(ids, lengths, before, here):
                    turn, order = order[:taken], order[taken:]
                    place = np.arange(first, first + taken)
                    block = np.empty(taken, dtype=np.int64)
                    for again in np.unique(place // length):
                        now = place // length == again
                        block[now] = permuted(place[now] % length, int(length), [seed, int(source), int(again)])
                    yield pd.DataFrame({"shard": shard, "slot": turn, "source_id": source, "block": block})

    tasks = docs.sparkSession.range(0, shards if len(ids) else 0, 1, max(1, shards // 4))
    taken = tasks.mapInPandas(filled, "shard long, slot long, source_id int, block long")

    offsets = _word_offsets(sized.where("size > 0").select("doc_id", "row", "source_id", "size"))
    last = F.col("start") + F.col("size") - 1
    cut = offsets.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), (last / block_words).cast("long"))))
    begins = F.greatest(F.col("start"), F.col("block") * block_words)
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = cut.select("doc_id", "row", "source_id", "block", (begins - F.col("start")).alias("first_word"), (ends - begins).alias("words"))
    # Both sides grow with the input, which the planner cannot see for rows made in tasks.
    mixture = taken.hint("merge").join(pieces, ["source_id", "block"]).select("shard", "slot", "doc_id", "row", "first_word", "words")
    return sized.select("doc_id", "row", "source", "size", "source_size", "target"), mixture


def mixture_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted, beside its source's target."""
    sizes, mixture = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = mixture.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("key")).agg(F.sum("words").alias("taken"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("key"))
    return sizes.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture as documents: each text holds the words that were taken from it, in order.

    A passage that is taken more than once follows as often. White space
    between the words of a piece stays, and a new line separates pieces that
    were not next to each other. Documents of which nothing is taken are left
    out, and so are rows without any word. Columns other than ``text`` and
    ``n_chars`` stay as they are.
    """
    _, mixture = mix_sources(docs)
    pieces = mixture.groupBy("doc_id", "row", "first_word").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("times"))
    piece = F.struct("first_word", "words", "times")
    taken = pieces.groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(piece)).alias("__pieces"))
    taken = taken.select(F.col("doc_id").alias("__id"), F.col("row").alias("__row"), "__pieces")

    @F.pandas_udf("string")
    def put_together(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        return pd.Series([_taken_text(t, p) for t, p in zip(texts, pieces)], dtype=object)

    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")) & (_row_key() == F.col("__row")))
    mixed = joined.withColumn("text", put_together("text", "__pieces"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.drop("__id", "__row", "__pieces")


def _taken_text(text: str, pieces: list[dict[str, int]]) -> str:
    """The pieces of a text, neighbours that are taken equally often as one."""
    words = [m.span() for m in re.finditer(WORD, text)]
    runs: list[list[int]] = []
    for piece in pieces:
        first, after, times = piece["first_word"], piece["first_word"] + piece["words"], piece["times"]
        if runs and runs[-1][1:] == [first, times]:
            runs[-1][1] = after
        else:
            runs.append([first, after, times])
    return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b, times in runs for _ in range(times))
