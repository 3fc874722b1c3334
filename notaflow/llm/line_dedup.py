"""Removal of passages that repeat across documents, by windows of lines.

From every line, the shortest run of lines with enough words is looked up, once
forwards and once backwards. Where such a window ends follows from its own
lines, so a passage has the same windows in every document, whatever stands
around it or was changed in it elsewhere. Two documents share a passage that is
long enough exactly where they share windows. Only lines that occur more than
once, byte for byte, are looked at; windows are compared by a 128-bit
fingerprint. The first occurrence of a window stays, and the lines of later
ones are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def _row_key() -> Column:
    """Tells rows apart by id and text, so that rows which repeat an id keep their own lines."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: its place among them, its line number, words and text."""
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(i.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"), line.alias("bytes")),
    )
    known = docs.where("doc_id is not null and text is not null")
    spread = known.select("doc_id", _row_key().alias("row"), F.posexplode(F.filter(lines, lambda x: x.words > 0)).alias("place", "l"))
    return spread.select("doc_id", "row", "place", "l.line", "l.words", F.xxhash64("l.bytes").alias("hash"), "l.bytes")


def _rotated(value: Column, by: Column) -> Column:
    """``value`` with its bits turned left; shifts look at the last six bits of ``by`` only."""
    return F.call_function("shiftleft", value, by).bitwiseOR(F.call_function("shiftrightunsigned", value, -by))


def repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of repeated lines with ``min_words`` words, from every line forwards and backwards.

    Returns ``doc_id``, ``row``, a fingerprint of the lines (``low``, ``high``),
    ``first_line``, ``last_line``, and ``begin`` and ``end`` in words.
    """
    lines = _lines(docs)
    # Equal smallest and largest bytes mean that every line with this hash is the same.
    shared = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("bytes").alias("low"), F.max("bytes").alias("high"))
    # Stored, so that the join deals both sides anew and can split a line that very many documents have.
    shared = materialize(shared.where("n > 1 and low = high").select("hash"), "lines")
    repeated = lines.drop("bytes").join(shared, "hash")
    document = Window.partitionBy("doc_id", "row")
    in_order = document.orderBy("place")
    # An exactly repeated row brings each line twice.
    once = repeated.withColumn("earlier", F.lag("place").over(in_order)).where("earlier is null or earlier < place")
    # Where other lines lie between, the word count jumps so far that no window reaches across.
    step = F.col("words") + F.when(F.col("earlier") == F.col("place") - 1, 0).otherwise(min_words)
    counted = once.withColumn("end", F.sum(step).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = counted.withColumns({
        "begin": F.col("end") - F.col("words"),
        "low": _rotated(F.col("hash"), F.col("place")),
        "high": _rotated(F.xxhash64("hash"), F.col("place")),
    })

    def window(lines_in_it: Window) -> Column:
        """The lines' hashes, each turned by its place in the window, and where the window lies."""
        over = {c: how(c).over(lines_in_it) for c, how in {"low": F.bit_xor, "high": F.bit_xor, "begin": F.min, "end": F.max}.items()}
        first, last = F.min("line").over(lines_in_it), F.max("line").over(lines_in_it)
        return F.struct(
            *[c.alias(name) for name, c in over.items()], F.min("place").over(lines_in_it).alias("place"),
            first.alias("first_line"), last.alias("last_line"),
        )

    found = counted.select(
        "doc_id", "row", F.col("begin").alias("last_begin"),
        window(document.orderBy("begin").rangeBetween(0, min_words - 1)).alias("forwards"),
        window(document.orderBy("end").rangeBetween(1 - min_words, 0)).alias("backwards"),
    )
    # A window that is long enough without its last line is no forward one.
    long_enough = F.col("forwards.end") - F.col("forwards.begin") >= min_words
    other = F.col("last_begin") - F.col("backwards.begin") >= min_words
    both = F.array_compact(F.array(F.when(long_enough, F.col("forwards")), F.when(other, F.col("backwards"))))
    spread = found.select("doc_id", "row", F.explode(both).alias("w"))
    prints = [_rotated(F.col(f"w.{c}"), -F.col("w.place")).alias(c) for c in ("low", "high")]
    return spread.select("doc_id", "row", *prints, "w.first_line", "w.last_line", "w.begin", "w.end")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Line ranges to remove: ``doc_id``, ``row`` and ``cuts`` (sorted ``first_line``, ``last_line``), with their ``words``."""
    windows = materialize(repeated_windows(docs, min_words), "windows")
    place = F.struct("doc_id", "row", "begin")
    first = windows.groupBy("low", "high").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = materialize(first.drop("n"), "first-windows")
    later = windows.join(first, ["low", "high"]).where(place != F.col("kept")).drop("low", "high", "kept")
    in_order = Window.partitionBy("doc_id", "row").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        later.withColumn("apart", F.when(F.col("begin") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("apart").over(in_order))
        .groupBy("doc_id", "row", "passage")
        .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"), (F.max("end") - F.min("begin")).alias("words"))
    )
    return passages.groupBy("doc_id", "row").agg(
        F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("cuts"), F.sum("words").alias("removed_words")
    )


def _without(text: Column, cuts: Column) -> Column:
    """The text without the lines of the sorted ranges ``cuts``."""

    def rest(lines: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c.last_line + 1))
        ends = F.concat(F.transform(cuts, lambda c: c.first_line), F.array(F.size(lines)))
        kept = F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda s: F.slice(lines, s.b + 1, s.e - s.b))
        return F.array_join(F.flatten(kept), "\n")

    # The one-element array keeps the split lines from being worked out again for every range.
    return F.element_at(F.transform(F.array(F.split(text, "\n", -1)), rest), 1)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``docs`` with repeated passages of at least ``min_words`` words cut from ``text``.

    Adds ``removed_words`` and ``removed_lines`` (the ranges of line numbers,
    from 0). Of each repeated window the occurrence in the smallest ``doc_id``
    stays, and so does the first occurrence of every line. No row is dropped: a whole copy is left with an empty text. Null and
    empty texts and rows without ``doc_id`` come back as they are, and exactly
    repeated rows are cut alike. Lines without words end no passage and go
    with the lines around them. Other columns pass through; columns of ``docs``
    named like the added ones are replaced.
    """
    found = repeated_passages(docs, min_words).select(
        F.col("doc_id").alias("__id"), F.col("row").alias("__row"), F.col("cuts").alias("__cuts"), F.col("removed_words").alias("__words")
    )
    joined = docs.join(found, (F.col("doc_id") == F.col("__id")) & (_row_key() == F.col("__row")), "left")
    cut = joined.withColumns(
        {
            "text": F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("__cuts"))),
            "removed_words": F.coalesce("__words", F.lit(0).cast("long")),
            "removed_lines": F.coalesce("__cuts", F.array().cast("array<struct<first_line:int,last_line:int>>")),
        }
    )
    return cut.drop("__id", "__row", "__cuts", "__words")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the passages of 50 words or more that an earlier document has."""
    cut = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), min_words=50)
    return cut.select("doc_id", "text", "removed_words", "removed_lines")
