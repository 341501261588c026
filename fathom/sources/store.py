"""Stored tables: reusable extracts and keyed upserts on plain parquet.

Everything is written under a shared folder.  By default that is the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is shared storage
every executor can reach; callers may pass their own.

A stored extract counts as complete only when Spark's job commit has written
its ``_SUCCESS`` marker, so a run stopped midway is rebuilt on the next call.

Keyed tables are hash-bucketed on their key.  A bucket holds the keys whose hash
ends in its bits, and one that grows beyond BUCKET_ROWS is split by one more bit,
so an update rewrites about as much in a large table as in a small one.  An
upsert writes the buckets that the new rows touch to a new version folder, and
then publishes one small manifest that says which version holds each bucket.  The manifest appears in a
single rename, so a stop at any point leaves the table as it was, and readers
see all of an update or nothing of it.  Folders of older versions stay until
their owner removes them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET = "bucket"
#: Rows that a bucket of a keyed table holds before it is split.
BUCKET_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and stored tables."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jd.get() if jd.isDefined() else None
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to storage every executor can reach")
    return d.rstrip("/")


def store_path(spark: SparkSession, name: str, *inputs: str, store_dir: str | None = None) -> str:
    """A folder for a stored table, keyed by its name and the inputs it was built from."""
    base = (store_dir or shared_dir(spark)).rstrip("/")
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "t"
    return f"{base}/fathom-store/{name}-{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def completed_at(spark: SparkSession, path: str) -> str:
    """A stamp of a complete extract that changes when it is rebuilt."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return str(fs.getFileStatus(p).getModificationTime())


def cached_parquet(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                   refresh: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Return the stored table at ``path``; build and store it first when absent.

    A complete extract is reused unchanged.  An incomplete one (no ``_SUCCESS``)
    or ``refresh=True`` rebuilds it with overwrite.
    """
    if refresh or not is_complete(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def buckets_for(rows: int, room: int = BUCKET_ROWS) -> int:
    """A power of two of buckets with room for so many rows."""
    return 1 << max(0, (rows - 1) // room).bit_length()


def even_buckets(count: int) -> list[int]:
    """The numbers of `count` buckets, a power of two: each has a leading 1 and then its bits."""
    if count & (count - 1):
        raise ValueError(f"the number of buckets must be a power of two, not {count}")
    return list(range(count, 2 * count))


def halves(bucket: int) -> tuple[int, int]:
    """The two buckets that a split leaves: one more bit, in front of the others."""
    size = 1 << (bucket.bit_length() - 1)
    return bucket + size, bucket + 2 * size


def bucket_of(key: Column, buckets: Iterable[int]) -> Column:
    """The bucket of a key among buckets of any depth that cover all keys."""
    by_depth: dict[int, list[int]] = {}
    for b in buckets:
        by_depth.setdefault(b.bit_length() - 1, []).append(b)
    found = None
    for depth in sorted(by_depth, reverse=True):
        here = F.xxhash64(key).bitwiseAND((1 << depth) - 1) + F.lit(1 << depth)
        found = here if found is None else F.when(here.isin(by_depth[depth]), here).otherwise(found)
    return found


def _manifests(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, f"{path.rstrip('/')}/manifests")
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n) for n in names if n.isdigit())


def _manifest(spark: SparkSession, path: str) -> dict | None:
    numbers = _manifests(spark, path)
    if not numbers:
        return None
    lines = spark.read.text(f"{path.rstrip('/')}/manifests/{numbers[-1]}").collect()
    return json.loads("".join(r[0] for r in lines))


def read_manifest(spark: SparkSession, path: str) -> dict[int, dict] | None:
    """The version folder and the rows of each bucket, or None where no table has been published."""
    held = _manifest(spark, path)
    return held and {int(b): state for b, state in held["buckets"].items()}


def publish(spark: SparkSession, path: str, schema: StructType, versions: dict[int, dict]) -> None:
    """Make a new state of the table visible, in one rename."""
    base = f"{path.rstrip('/')}/manifests"
    fs, hidden = _fs(spark, f"{base}/.{uuid.uuid4().hex}")
    out = fs.create(hidden)
    try:
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "buckets": versions}).encode()))
    finally:
        out.close()
    number = (_manifests(spark, path) or [0])[-1] + 1
    if not fs.rename(hidden, _fs(spark, f"{base}/{number}")[1]):
        raise RuntimeError(f"could not publish {base}/{number}")


def _write_version(df: DataFrame, path: str, key: str, buckets: Iterable[int]) -> dict[int, dict]:
    """Write rows by bucket to a folder of their own; large buckets are spread over several tasks."""
    buckets, version = list(buckets), uuid.uuid4().hex
    folder = f"{path.rstrip('/')}/versions/{version}"
    df.withColumn(BUCKET, bucket_of(F.col(key), buckets)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    written = df.sparkSession.read.schema(f"{BUCKET} long").parquet(folder).groupBy(BUCKET).count()
    rows = dict(map(tuple, written.collect()))  # a number per bucket
    return {b: {"version": version, "rows": rows.get(b, 0)} for b in buckets}


def _read_buckets(spark: SparkSession, path: str, versions: dict[int, dict]) -> DataFrame:
    schema = StructType.fromJson(_manifest(spark, path)["schema"])
    by_version: dict[str, list[int]] = {}
    for bucket, held in versions.items():
        if held["rows"]:
            by_version.setdefault(held["version"], []).append(bucket)
    reader = spark.read.schema(StructType([*schema.fields, StructField(BUCKET, LongType())]))
    parts = [reader.parquet(f"{path.rstrip('/')}/versions/{v}").where(F.col(BUCKET).isin(b)).drop(BUCKET) for v, b in sorted(by_version.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_keyed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Replace the keyed table at ``path``; the rows decide on the buckets unless a power of two is given."""
    publish(df.sparkSession, path, df.schema, _write_version(df, path, key, even_buckets(buckets or buckets_for(df.count()))))


def upsert(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int | None,
           resolve: Callable[[DataFrame], DataFrame], room: int = BUCKET_ROWS) -> None:
    """Merge ``rows`` into the keyed table at ``path``.

    ``resolve`` reduces the union of stored and new rows to one row per key.  It
    must be idempotent (applying the same batch twice changes nothing), which
    holds for "latest record wins" and for "new aggregate replaces old".  Only
    the buckets that receive new rows are read and written, and those that have
    more than ``room`` rows are split.  ``buckets`` counts only for a new table.
    """
    versions = read_manifest(spark, path)
    if versions is None:
        write_keyed(resolve(rows), path, key, buckets)
        return
    new = rows.withColumn(BUCKET, bucket_of(F.col(key), versions))
    added = dict(map(tuple, new.groupBy(BUCKET).count().collect()))  # a number per bucket at most
    if not added:
        return
    touched = {b: versions.pop(b) for b in added}
    stored = _read_buckets(spark, path, touched)
    merged = resolve(stored.unionByName(new.select(*stored.columns)))
    written = []
    for bucket, held in touched.items():
        parts = [bucket]
        while held["rows"] + added[bucket] > room * len(parts):
            parts = [half for b in parts for half in halves(b)]
        written += parts
    # Keys are told apart by the whole set of buckets, of which only these have rows here.
    publish(spark, path, stored.schema, versions | _write_version(merged, path, key, written))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    versions = read_manifest(spark, path)
    if versions is None:
        raise FileNotFoundError(f"no keyed table has been published at {path}")
    return _read_buckets(spark, path, versions)
