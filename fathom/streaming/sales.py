"""Structured Streaming jobs over a stream of sale records.

Each job reads sale files as they land in a folder and keeps its result in a
keyed parquet table (see ``fathom.sources.store``) that it updates in place.
Progress lives in the query's checkpoint folder, so a stopped job resumes
where it left off: Spark replays an unfinished micro-batch, and every write
here is an idempotent upsert by key, so a replay neither loses nor repeats a
record's effect.

* latest sale per parcel: each micro-batch is reduced to its latest record per
  parcel and merged into the stored table with the same rule (greatest date
  text, then greatest id).  The stored table is the only state, so nothing
  per parcel is held in the streaming state store, and a late record replaces
  the stored row only when it wins.
* per-zip and per-date statistics: streaming aggregations without a
  watermark, so no record is ever dropped for arriving late.  Their state has
  one row per zip code or per calendar date, a bounded key space.  Update
  mode emits only the keys a batch changed; they overwrite the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fathom.operators import relational
from fathom.sources import store
from fathom.sources.validate import SALE_SCHEMA

LATEST_ORDER = ["transactiondate", "id"]
BATCH = "_batch"


def sale_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sale records (id, parcelid, logerror, transactiondate text) from parquet files landing in a folder."""
    reader = spark.readStream.schema(SALE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _upsert_once(rows: DataFrame, table_path: str, key: str, buckets: int | None, order: list[str]) -> None:
    """Merge a micro-batch that is computed a single time, though the merge reads it more than once."""
    rows.persist()
    try:
        store.upsert(rows.sparkSession, table_path, rows, key, buckets, resolve=lambda df: relational.latest_per_key(df, key, order))
    finally:
        rows.unpersist()


def latest_sale_per_parcel(sales: DataFrame, table_path: str, checkpoint: str,
                           buckets: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each parcel's latest sale in the keyed table at ``table_path``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = relational.latest_per_key(batch, "parcelid", LATEST_ORDER)
        _upsert_once(latest, table_path, "parcelid", buckets, LATEST_ORDER)

    return _start(sales.writeStream.foreachBatch(merge), checkpoint, available_now)


def _aggregate_sink(table_path: str, key: str, buckets: int | None):
    """foreachBatch writer: rows of a later batch replace the stored rows of their key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        _upsert_once(rows, table_path, key, buckets, [BATCH])
    return write


def zip_error_stats(sales: DataFrame, parcels: DataFrame, table_path: str, checkpoint: str,
                    buckets: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running n, mean and sample variance of log error per zip code.

    Each record takes its parcel's zip through a stream-static join; records
    whose parcel has no zip are left out.
    """
    zips = parcels.select("parcelid", "regionidzip").filter(
        F.col("regionidzip").isNotNull() & ~F.isnan("regionidzip"))
    joined = sales.join(zips, "parcelid")
    stats = joined.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean"), F.var_samp("logerror").alias("var"))
    writer = stats.writeStream.outputMode("update").foreachBatch(_aggregate_sink(table_path, "regionidzip", buckets))
    return _start(writer, checkpoint, available_now)


def daily_sale_counts(sales: DataFrame, table_path: str, checkpoint: str,
                      buckets: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Sales and mean log error per transaction date text, late records included."""
    daily = sales.groupBy("transactiondate").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("logerror").alias("mean_logerror"))
    writer = daily.writeStream.outputMode("update").foreachBatch(_aggregate_sink(table_path, "transactiondate", buckets))
    return _start(writer, checkpoint, available_now)


def read_result(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored result of a streaming job, without bookkeeping columns."""
    df = store.read_keyed(spark, table_path)
    return df.drop(BATCH) if BATCH in df.columns else df
