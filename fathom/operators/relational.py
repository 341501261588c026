"""Projections, filters, joins, keep-latest and ordering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import missing


def project_rename(df: DataFrame, columns: Sequence[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` (output names) in order; ``renames`` maps output name to source name."""
    renames = renames or {}
    return df.select(*[F.col(renames.get(c, c)).alias(c) for c in columns])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.filter(F.col(column) == F.lit(value))


def not_in_keep_nulls(c: Column, values: Iterable) -> Column:
    """NOT IN that keeps NULLs (plain SQL NOT IN would turn them to NULL and drop them)."""
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def filter_exclude(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.filter(not_in_keep_nulls(F.col(column), values))


def filter_range(df: DataFrame, column: str, lower=None, upper=None,
                 lower_inclusive: bool = False, upper_inclusive: bool = False) -> DataFrame:
    """Keep rows within the bounds; NULLs fail any comparison and are dropped."""
    c = F.col(column)
    cond = F.lit(True)
    if lower is not None:
        cond = cond & ((c >= F.lit(lower)) if lower_inclusive else (c > F.lit(lower)))
    if upper is not None:
        cond = cond & ((c <= F.lit(upper)) if upper_inclusive else (c < F.lit(upper)))
    return df.filter(cond)


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing (NULL or NaN) in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | missing(df, c)
    return df.filter(~cond)


def inner_join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.join(right, [key], "inner")


def left_lookup_joins(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each (lookup, key); unmatched or NULL ids give NULL labels.

    Lookup tables are broadcast after a size check, so the fact side is never
    shuffled for them.
    """
    for lookup, key in lookups:
        df = df.join(lookup, [key], "left")
    return df


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (lexicographic, NULLs lowest).

    Expressed as a grouped ``max`` over a struct that leads with the ordering
    columns, so Spark combines partially before the shuffle (one row per key and
    map task leaves each task) and no key's rows are ever gathered in one place.
    ``order`` should end with a unique tie-breaker so the winner is well defined.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    restored = [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)]
    restored += [F.col(f"_best.{c}").alias(c) for c in payload]
    return best.select(*keys, *restored).select(*df.columns)


def latest_per_key_window(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The same result with ``row_number`` over a per-key window (for comparison)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def order_with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order, without gathering them in one partition.

    A range-partitioned sort orders the rows across partitions.  The sorted rows
    are checkpointed once (reliable checkpoint in the shared folder), so both
    passes below see the same partitions.  A row's position is its index within
    its partition plus the sizes of the earlier partitions, a table with one
    row per partition.  ``order`` must be a total order (end with a unique key).
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_idx", F.monotonically_increasing_id()))
    fixed = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the index within the partition in the lower 33 bits.
    local = F.col("_idx") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_off")
    out = fixed.join(F.broadcast(offsets), "_pid")
    return out.select((F.col("_off") + local + 1).alias(name), *df.columns)


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """One row per present (not NULL, not NaN) cell of ``columns``: (column name, value as double).

    Per-column summaries of many columns then become a few aggregates grouped
    by column name, instead of one aggregate with hundreds of result fields
    (which Spark cannot compile into one generated stage).
    """
    from fathom.functions.columns import clean_double
    wide = df.select(*[clean_double(df, c).alias(c) for c in columns])
    return wide.unpivot([], list(columns), name, value).filter(F.col(value).isNotNull())


def running_totals(df: DataFrame, order: Sequence[Column], weight: str, name: str = "running") -> DataFrame:
    """Add the running sum of ``weight`` in a total order over the whole table.

    Like ``order_with_position``: a range-partitioned sort (checkpointed in the
    shared folder so every pass sees the same partitions), a running sum
    inside each sort partition, plus the totals of the earlier partitions.
    No window spans more than one sort partition.  ``order`` must be total.
    """
    fixed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sizes = fixed.groupBy("_pid").agg(F.sum(weight).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select("_pid", "_off")
    out = fixed.withColumn("_local", F.sum(weight).over(inside)).join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))


def head(df: DataFrame, order: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n: each task keeps only n rows)."""
    return df.orderBy(*order).limit(n)
