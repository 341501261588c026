"""Approximate summaries in one pass, with a stated error.

- Quantiles: ``percentile_approx`` (a mergeable quantile summary) whose rank
  error is at most 1 / accuracy of the values; accuracy is set from the wanted
  rank error with a safety factor.
- Distinct counts: ``approx_count_distinct`` (HyperLogLog++) at a relative
  standard deviation well below the wanted error.
- Frequent values: the exact grouped count, which Spark combines partially
  before the shuffle, then a top-k that keeps only k rows per task.  Counts
  are therefore exact, which satisfies any error bound.

Each sketch is partial-aggregated per task and merged, so a hot group or a
hot value costs no more than a cold one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double


def accuracy_for(rank_error: float, safety: float = 4.0) -> int:
    return int(math.ceil(safety / rank_error))


def approx_fences(df: DataFrame, column: str, rank_error: float = 0.001, k: float = 1.5) -> DataFrame:
    """n, approximate q1 and q3, the fences they imply, and rows strictly inside them."""
    v = clean_double(df, column)
    row = df.agg(F.count(v).alias("n"),
                 F.percentile_approx(v, [0.25, 0.75], accuracy_for(rank_error)).alias("q")).collect()[0]
    n, q = row["n"], row["q"]
    spark = df.sparkSession
    if q is None:
        return spark.createDataFrame([(n, None, None, None, None, 0)],
                                     "n bigint, q1 double, q3 double, lower double, upper double, kept bigint")
    q1, q3 = q
    lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    kept = df.agg(F.count_if((v > F.lit(lower)) & (v < F.lit(upper))).alias("_kept"))
    return kept.select(F.lit(n).cast("long").alias("n"), F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
                       F.lit(lower).alias("lower"), F.lit(upper).alias("upper"),
                       F.col("_kept").cast("long").alias("kept"))


def approx_distinct(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values (HyperLogLog++) and the exact non-null count."""
    rsd = relative_error / 2.0
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias("distinct"),
                  F.count(column).cast("long").alias("values"))


def approx_quartiles(df: DataFrame, columns: Sequence[str], rank_error: float = 0.01) -> DataFrame:
    """count, q1, median, q3 of every column in one pass, each within the stated rank error."""
    acc = accuracy_for(rank_error)
    aggs = []
    for i, c in enumerate(columns):
        v = clean_double(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [0.25, 0.5, 0.75], acc).alias(f"q{i}")]
    row = df.agg(*aggs).collect()[0]
    data = []
    for i, c in enumerate(columns):
        q = row[f"q{i}"] if row[f"n{i}"] else None
        data.append((c, row[f"n{i}"], *(q if q else [None, None, None])))
    return df.sparkSession.createDataFrame(data, "column string, count bigint, q1 double, median double, q3 double")


def approx_group_median(df: DataFrame, group: str, value: str, rank_error: float = 0.01) -> DataFrame:
    """Per non-null group: exact count and approximate median (one mergeable sketch per group)."""
    v = clean_double(df, value)
    return (df.filter(F.col(group).isNotNull() & ~F.isnan(F.col(group).cast("double")))
            .groupBy(group)
            .agg(F.count(v).cast("long").alias("n"),
                 F.percentile_approx(v, 0.5, accuracy_for(rank_error)).alias("median")))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values with their counts, ranked 1..k.

    Ties in count are ranked by value, so the result is deterministic.
    """
    v = F.col(column)
    counts = (df.filter(v.isNotNull() & ~F.isnan(v.cast("double")))
              .groupBy(column).agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.col("count").desc(), v.asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), v.asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, F.col("count").cast("long"))
