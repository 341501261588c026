"""Numbers behind charts: histograms, box plots and binned scatter plots.

Bin edges are lo + i * w with w = (hi - lo) / bins; bin i holds
[edge(i-1), edge(i)) and the last bin also holds hi.  A constant column is
widened to [lo - 0.5, hi + 0.5].  A value's bin is one plus the number of
inner edges at or below it, so it agrees with the edges exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double
from fathom.operators.quantiles import grouped_quantiles
from fathom.operators.relational import long_values
from fathom.operators.summaries import numbers

# Above this many columns, column ranges are found on the long (column, value) form.
WIDE_COLUMNS = 40
# Above this many columns, values are binned on the long form.
FEW_COLUMNS = 4


def bin_range(lo: float, hi: float) -> tuple[float, float]:
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def edges(lo: float, hi: float, bins: int) -> list[float]:
    lo, hi = bin_range(lo, hi)
    w = (hi - lo) / bins
    return [lo] + [lo + i * w for i in range(1, bins)] + [hi]


def bin_of(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number 1..bins of x (NULL stays NULL)."""
    e = edges(lo, hi, bins)
    b = F.lit(1)
    for edge in e[1:-1]:
        b = b + (x >= F.lit(edge)).cast("int")
    return F.when(x.isNotNull(), b)


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of several columns in two passes.

    Pass one collects each column's min and max (two numbers per column); pass
    two bins every value and counts per (column, bin) with partial
    aggregation.  Every bin appears, with 0 for empty ones; a column with no
    values gets no rows.
    """
    columns = list(columns)
    spark = df.sparkSession
    vals = {c: clean_double(df, c) for c in columns}
    ranges = {}
    if len(columns) > WIDE_COLUMNS:
        # Many columns: min and max grouped by column name on the long form.
        found = (long_values(df, columns).groupBy("column")
                 .agg(F.min("value").alias("mn"), F.max("value").alias("mx")).collect())
        by = {r["column"]: (r["mn"], r["mx"]) for r in found}
        ranges = {c: by[c] for c in columns if c in by}
    elif columns:
        aggs = []
        for i, c in enumerate(columns):
            aggs += [F.min(vals[c]).alias(f"mn{i}"), F.max(vals[c]).alias(f"mx{i}")]
        row = df.agg(*aggs).collect()[0]
        for i, c in enumerate(columns):
            if row[f"mn{i}"] is not None:
                ranges[c] = (row[f"mn{i}"], row[f"mx{i}"])
    grid = []
    for c, (lo, hi) in ranges.items():
        e = edges(lo, hi, bins)
        grid += [(c, b + 1, e[b], e[b + 1]) for b in range(bins)]
    grid_df = spark.createDataFrame(grid, "column string, bin int, low double, high double")
    if not ranges:
        return grid_df.withColumn("count", F.lit(0).cast("long"))
    if len(ranges) > FEW_COLUMNS:
        # Bin the long form against each column's inner edges (a small broadcast table),
        # so the generated code does not grow with the number of columns.
        inner = spark.createDataFrame([(c, edges(lo, hi, bins)[1:-1]) for c, (lo, hi) in ranges.items()],
                                      "column string, _inner array<double>")
        binned = long_values(df, list(ranges)).join(F.broadcast(inner), "column").select(
            "column", (F.size(F.filter("_inner", lambda e: F.col("value") >= e)) + 1).alias("bin"))
        counted = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    else:
        items = [F.struct(F.lit(c).alias("column"), bin_of(vals[c], lo, hi, bins).alias("bin"))
                 for c, (lo, hi) in ranges.items()]
        counted = (df.select(F.explode(F.array(*items)).alias("e"))
                   .filter(F.col("e.bin").isNotNull())
                   .groupBy("e.column", "e.bin").agg(F.count(F.lit(1)).alias("count")))
    out = grid_df.join(F.broadcast(counted), ["column", "bin"], "left")
    return out.select("column", "bin", "low", "high", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of one column: bin, low, high, count."""
    return column_histograms(df, [column], bins).drop("column")


def box_stats(df: DataFrame, segment: Column, value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per segment.

    Whiskers are the extreme values inside the inclusive fences
    q1 - k IQR and q3 + k IQR; outliers are the values outside them.
    Segments come from the exact grouped quantiles, which are joined back to
    the rows (broadcast when the segment table is small).
    """
    rows = df.select(segment.alias("segment"), clean_double(df, value).alias("x")).filter(
        F.col("segment").isNotNull() & F.col("x").isNotNull())
    q = grouped_quantiles(rows, ["segment"], "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = q.select("segment", "n", "q1", "median", "q3",
                      (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    joined = rows.join(fenced.select("segment", "_lo", "_hi"), "segment")
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    ends = joined.groupBy("segment").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return fenced.join(ends, "segment").select(
        "segment", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long").alias("outliers"))


def binned_scatter(df: DataFrame, x: str, y: str, facet: str | None = None, hue: str | None = None,
                   bins: int = 10) -> DataFrame:
    """Counts per (facet, x_bin, y_bin) cell, with the mean of ``hue`` when given.

    Rows missing x or y are dropped.  The bins of each axis span its range over
    all kept rows (shared by every facet).  Only occupied cells appear.
    """
    cols = [clean_double(df, x).alias("_x"), clean_double(df, y).alias("_y")]
    if facet is not None:
        cols.append(F.col(facet).alias("_f"))
    if hue is not None:
        cols.append(clean_double(df, hue).alias("_h"))
    rows = df.select(*cols).filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    r = rows.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).collect()[0]
    keys = []
    if facet is not None:
        keys.append(F.col("_f").alias(facet))
    if r[0] is None:
        binned = rows.select(*keys, F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
                             *([F.col("_h")] if hue else []))
    else:
        binned = rows.select(*keys, bin_of(F.col("_x"), r[0], r[1], bins).alias("x_bin"),
                             bin_of(F.col("_y"), r[2], r[3], bins).alias("y_bin"),
                             *([F.col("_h")] if hue else []))
    group = ([facet] if facet else []) + ["x_bin", "y_bin"]
    aggs = [F.count(F.lit(1)).alias("count")]
    if hue is not None:
        aggs.append(F.avg("_h").alias(f"mean_{hue}"))
    return binned.groupBy(*group).agg(*aggs)


def column_scatters(df: DataFrame, columns: Sequence[str], y: str, bins: int = 10) -> DataFrame:
    """Counts per cell of ``y`` against each of several columns: column, x_bin, y_bin, count.

    Each column uses the rows where it and ``y`` are present, and both axes span
    these rows.  One pass finds the ranges.  In the second, each task fills a
    grid for every column, so no row is repeated for its columns.  A column that
    is absent or has no values gives no rows.
    """
    columns = [c for c in columns if c in df.columns]
    rows = numbers(df, [y, *columns]).where("c0 is not null")
    held = [F.when(F.col(f"c{k}").isNotNull(), F.col("c0")) for k in range(1, len(columns) + 1)]
    ends = [f(c) for k, own in enumerate(held, 1) for c in (F.col(f"c{k}"), own) for f in (F.min, F.max)]
    found = list(rows.agg(*ends).first()) if columns else []
    inner = {k: [np.array(edges(*found[4 * k + a : 4 * k + a + 2], bins)[1:-1]) for a in (0, 2)] for k in range(len(columns)) if found[4 * k] is not None}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = {k: np.zeros(bins * bins, np.int64) for k in inner}
        for batch in batches:
            value = batch.column(0).to_numpy()
            for k, (across, up) in inner.items():
                there = batch.column(k + 1).is_valid().to_numpy(zero_copy_only=False)
                x = batch.column(k + 1).drop_null().to_numpy()
                cell = np.searchsorted(across, x, side="right") * bins + np.searchsorted(up, value[there], side="right")
                grids[k] += np.bincount(cell, minlength=bins * bins)
        out = [(columns[k], cell // bins + 1, cell % bins + 1, int(grid[cell])) for k, grid in grids.items() for cell in np.flatnonzero(grid).tolist()]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], pa.schema(list(zip(names, types, strict=True))))

    names, types = ["column", "x_bin", "y_bin", "count"], [pa.string(), pa.int32(), pa.int32(), pa.int64()]
    return (rows.mapInArrow(fill, "column string, x_bin int, y_bin int, count long")
            .groupBy("column", "x_bin", "y_bin").agg(F.sum("count").alias("count")))
