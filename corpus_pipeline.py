"""A training corpus from raw documents: clean, without repeats, mixed and packed.

Each stage takes the documents that the one before has kept, from a stored
table, and returns the documents that it keeps; the last returns the packed
sequences. ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.line_dedup import remove_repeated_passages
from notaflow.llm.mixing import mixed_documents
from notaflow.llm.packing import pack
from notaflow.llm.simhash import one_of_each_group
from notaflow.llm.toxicity import toxicity, train_severity
from notaflow.session import materialize


#: Texts handed to Python at a time. Python workers live on from stage to stage, and long texts add up.
TEXTS_PER_BATCH = "500"


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, by a severity model learned from the folder's labels; null and empty texts stay."""
    _small_batches(spark)
    model = train_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(~toxicity(spark, model, F.col("text")).toxic)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; no document is dropped, null texts stay null."""
    cut = remove_repeated_passages(docs, min_words=50)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints within four bits; texts without words are one group."""
    _small_batches(spark)
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight gives it; texts hold the words that were taken.

    Documents without words go; a null source is one like any other.
    """
    _small_batches(spark)
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mixture and pack it into sequences of up to 4096 tokens."""
    _small_batches(spark)
    return pack(docs, "word_bpe_49k.json")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeats),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``; every stage's result is stored before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
