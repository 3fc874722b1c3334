"""Bounded samples of labelled rows for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of a rarer one), the same ones in each run.

    Rows are taken by a hash of ``key``, so the sample is spread over the whole
    table. Rows with a null key or label are left out. ``labels`` should be
    narrow: join the texts to the sample, which is small enough to broadcast.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    if not counts:
        return known
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < per_label / count))
    return known.where(chosen)
