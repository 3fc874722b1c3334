"""Structured Streaming versions of the sales ingest, header merge and movement volume.

All three read Parquet files as they land in a folder, with a fixed schema,
and survive stops and restarts:

* Every micro-batch writes its contribution into its own partition
  (``lote=<batch id>``) with dynamic partition overwrite. A batch that is
  replayed after a failure overwrites exactly what it wrote before, so the
  output is exactly-once without keeping aggregation state.
* Results are read by folding those partitions: summing partial aggregates,
  or taking the newest receipt per invoice id. A long-running stream's
  partitions can be compacted by writing the folded result once as a new
  base partition.
* Cross-batch duplicate ids are removed with ``dropDuplicates`` on the
  checkpointed state store (RocksDB when the session does not choose one).

Each ``start_*`` function returns the running query; ``run_*`` runs one
``availableNow`` pass and returns the result table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from notaflow.functions.dates import month_start
from notaflow.operators.invoices import HEADER_COLUMNS, current_headers, merge_headers
from notaflow.operators.movements import fold_movement_type
from notaflow.sources.sales_export import RAW_SCHEMA, parse_sales

SUM20 = "decimal(18,2)"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("lote", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("lote")
        .parquet(path)
    )


def _batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What all batches have written to ``path`` so far, which may be nothing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


# --- sales export: running daily revenue ---------------------------------------------------

REVENUE_SCHEMA = "dia date, bruta decimal(28,2), liquida decimal(28,2), linhas bigint"

def start_sales_daily_revenue(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse each batch of the export; write quarantined rows and per-day partial sums."""
    out = out_dir.rstrip("/")
    raw = _file_stream(spark, source, RAW_SCHEMA, max_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sales(batch).persist()
        _write_batch_partition(parsed.filter(F.col("motivo").isNotNull()).select("linha", "motivo"), f"{out}/quarentena", batch_id)
        accepted = parsed.filter(F.col("motivo").isNull() & F.col("data").isNotNull())
        value = F.coalesce(F.col("valor_total"), F.lit(0).cast(SUM20))
        partial = accepted.groupBy(F.col("data").cast("date").alias("dia")).agg(
            F.sum(value).alias("bruta"),
            F.sum(F.when(~F.col("void"), value).otherwise(F.lit(0).cast(SUM20))).alias("liquida"),
            F.count(F.lit(1)).alias("linhas"),
        )
        _write_batch_partition(partial, f"{out}/parciais", batch_id)
        parsed.unpersist()

    writer = raw.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sales_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: the per-batch partial sums added up per day."""
    partials = _batches(spark, f"{out_dir.rstrip('/')}/parciais", REVENUE_SCHEMA)
    return partials.groupBy("dia").agg(
        F.sum("bruta").cast(SUM20).alias("receita_bruta"),
        F.sum("liquida").cast(SUM20).alias("receita_liquida"),
        F.sum("linhas").cast("bigint").alias("linhas"),
    )


def sales_monthly_from_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly rollup of the streamed daily revenue."""
    daily = sales_daily_revenue(spark, out_dir)
    return daily.groupBy(month_start(F.col("dia")).alias("mes")).agg(
        F.sum("receita_bruta").cast(SUM20).alias("receita_bruta"), F.sum("linhas").alias("linhas")
    )


# --- invoice headers: current table ----------------------------------------------------------

HEADER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("filial_id", T.LongType()),
    T.StructField("emitente_id", T.LongType()), T.StructField("destinatario_id", T.LongType()),
    T.StructField("numero", T.LongType()), T.StructField("serie", T.IntegerType()),
    T.StructField("modelo", T.StringType()), T.StructField("tipo_operacao", T.StringType()),
    T.StructField("uf_origem", T.StringType()), T.StructField("uf_destino", T.StringType()),
    T.StructField("ind_final", T.BooleanType()), T.StructField("data_emissao", T.DateType()),
    T.StructField("status", T.StringType()), T.StructField("estoque_postado", T.BooleanType()),
    T.StructField("recebido_em", T.TimestampNTZType()),
])


def start_header_upsert(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each batch's newest receipt per id into the batch's own partition.

    A batch writes only its own reduced rows, never the whole table, so a
    micro-batch costs the size of the batch. A replayed batch overwrites its
    partition with the same rows. The current table is the fold of all
    partitions (newest receipt per id), which does not depend on how the rows
    were cut into batches.
    """
    table = f"{out_dir.rstrip('/')}/cabecalhos"
    raw = _file_stream(spark, source, HEADER_SCHEMA, max_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(current_headers(batch.select(*HEADER_COLUMNS)), table, batch_id)

    writer = raw.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_header_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest receipt per id over every batch partition written so far."""
    return merge_headers(None, _batches(spark, f"{out_dir.rstrip('/')}/cabecalhos", HEADER_SCHEMA))


# --- movements: daily volume per product ---------------------------------------------------

MOVEMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("product_id", T.LongType()),
    T.StructField("mov_type", T.StringType()), T.StructField("qty", T.LongType()),
])


VOLUME_SCHEMA = "product_id bigint, dia date, mov_type string, movimentos bigint, qty bigint"


def start_movement_volume(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Drop ids seen in any earlier batch, then write per-batch partial counts and sums."""
    _use_rocksdb(spark)
    out = out_dir.rstrip("/")
    rows = _file_stream(spark, source, MOVEMENT_SCHEMA, max_files)
    unique = rows.dropDuplicates(["id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("mov_type", fold_movement_type(F.col("mov_type"))).filter(F.col("mov_type").isNotNull())
        partial = typed.groupBy("product_id", F.col("created_at").cast("date").alias("dia"), "mov_type").agg(
            F.count(F.lit(1)).alias("movimentos"), F.sum("qty").alias("qty")
        )
        _write_batch_partition(partial, f"{out}/parciais", batch_id)

    writer = unique.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def movement_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = _batches(spark, f"{out_dir.rstrip('/')}/parciais", VOLUME_SCHEMA)
    return partials.groupBy("product_id", "dia", "mov_type").agg(
        F.sum("movimentos").cast("bigint").alias("movimentos"), F.sum("qty").cast("bigint").alias("qty")
    )
