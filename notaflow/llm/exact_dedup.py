"""Exact duplicates, found with a Bloom filter so that unique documents do not shuffle.

The first pass counts 64-bit hashes of the texts. Those that occur more than
once make up the filter: each sets two bits of one 64-bit word. The second pass
tests every document against it. Only documents that may be repeated are
grouped by their text's digest; the rest pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.session import materialize

#: The filter holds at most this many 64-bit words, so it can be sent to every
#: task. With over about ten million repeated texts, ever more documents are
#: grouped needlessly; the result stays the same. Unique texts don't fill it.
MOST_WORDS = 1 << 20


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def may_repeat(digests: DataFrame) -> DataFrame:
    """``digests`` with ``maybe``: false only where no other row has the same ``text_sha256``."""
    hashed = digests.withColumn("hash", F.xxhash64("text_sha256"))
    repeated = hashed.groupBy("hash").count().where("count > 1").withColumns(_filter_place(F.col("hash")))
    bloom = repeated.groupBy("word").agg(F.bit_or("bits").alias("filter"))
    # At most MOST_WORDS pairs of numbers.
    tested = hashed.withColumns(_filter_place(F.col("hash"))).join(F.broadcast(bloom), "word", "left")
    passes = F.coalesce(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return tested.select(*digests.columns, passes.alias("maybe"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every row of ``docs`` which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with the same
    text), ``group_size``, ``kept`` and ``text_sha256``. Null, empty and blank
    texts are compared like any other. Of rows that repeat the smallest
    ``doc_id`` itself, all are marked kept: they are the same document. A row
    without ``doc_id`` is kept only when no equal text has one. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    digests = materialize(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")), "digests")
    tested = may_repeat(digests)
    maybe = tested.where("maybe").drop("maybe")
    groups = maybe.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Stored, so that the join deals both sides anew and can split a text with very many copies.
    groups = materialize(groups, "groups")
    alone = tested.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    shared = maybe.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.union(shared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _filter_place(hashed: Column) -> dict[str, Column]:
    """Word of the filter, and the two bits in it, that a text's hash sets."""
    bit = [F.shiftrightunsigned(hashed, shift).bitwiseAND(63).cast("int") for shift in (40, 50)]
    one = F.lit(1).cast("long")
    return {
        "word": hashed.bitwiseAND(MOST_WORDS - 1),
        "bits": F.call_function("shiftleft", one, bit[0]).bitwiseOR(F.call_function("shiftleft", one, bit[1])),
    }


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same result in DuckDB, for comparison.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
