"""Feature preparation: repeatable splits, dummy columns and min-max scaling.

Fitting steps (levels, ranges) return small parameters read on the driver;
applying them is a lazy column expression, so held-out rows never change a
fitted parameter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double, split_hash, split_hash_int, split_label

SEED = 333


def train_validate_test(df: DataFrame, key: str, seed: int = SEED, test: float = 0.2,
                        validate: float = 0.2, name: str = "split") -> DataFrame:
    """Add a ``split`` column (train / validate / test) from a hash of the key.

    No shuffle and no dependence on partitioning or row order; the sizes are
    about (1 - test - validate), validate and test of the rows.
    """
    return df.withColumn(name, split_label(split_hash(F.col(key), seed), test, test + validate))


def exact_split_sizes(n: int, test: float = 0.2, validate_of_rest: float = 0.25) -> tuple[int, int, int]:
    n_test = math.ceil(test * n)
    n_val = math.ceil(validate_of_rest * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def train_validate_test_exact(df: DataFrame, key: str, seed: int = SEED, test: float = 0.2,
                              validate_of_rest: float = 0.25, name: str = "split",
                              rows_per_range: int = 1_000_000) -> DataFrame:
    """Exact sizes: the first ceil(test n) rows by (hash, key) are test, the next
    ceil(validate_of_rest (n - test)) validate, the rest train.

    The 32-bit hash is uniform, so its top bits cut the rows into balanced
    ranges; a row's position is its range's offset plus its row number inside
    the range.  The number of ranges grows with the row count (about
    ``rows_per_range`` rows each, 256 at least), so no range outgrows
    one task.  The key must be unique and non-null.
    """
    h = split_hash_int(F.col(key), seed)
    n_rows = df.count()
    bits = min(31, max(8, math.ceil(math.log2(max(1.0, n_rows / rows_per_range)))))
    shift = 32 - bits
    ranked = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift).cast("int"))
    sizes = ranked.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    n = sum(r["_n"] for r in sizes)
    n_train, n_val, n_test = exact_split_sizes(n, test, validate_of_rest)
    offsets, run = [], 0
    for r in sorted(sizes, key=lambda r: r["_b"]):
        offsets.append((r["_b"], run))
        run += r["_n"]
    off = df.sparkSession.createDataFrame(offsets, "_b int, _off long")
    w = Window.partitionBy("_b").orderBy("_h", key)
    pos = ranked.withColumn("_i", F.row_number().over(w)).join(F.broadcast(off), "_b")
    position = F.col("_off") + F.col("_i")
    label = (F.when(position <= F.lit(n_test), F.lit("test"))
             .when(position <= F.lit(n_test + n_val), F.lit("validate")).otherwise(F.lit("train")))
    return pos.withColumn(name, label).drop("_h", "_b", "_i", "_off")


def category_levels(df: DataFrame, column: str, max_levels: int | None = None) -> list[str]:
    """Distinct non-null values sorted by code point; fails beyond ``max_levels``, if given."""
    found = df.select(column).filter(F.col(column).isNotNull()).distinct()
    levels = [r[0] for r in (found if max_levels is None else found.limit(max_levels + 1)).collect()]
    if max_levels is not None and len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(levels)


def dummy_encode(df: DataFrame, column: str, levels: Sequence[str] | None = None, prefix: str = "",
                 drop_first: bool = True, dtype: str = "int", max_levels: int | None = None) -> DataFrame:
    """Replace a category with 0/1 columns, one per level (less the first).

    A NULL category gives 0 in every column.  New columns are named
    ``prefix + level`` and must not clash with existing columns.
    """
    levels = list(levels) if levels is not None else category_levels(df, column, max_levels)
    keep = levels[1:] if drop_first else levels
    rest = [c for c in df.columns if c != column]
    names = [f"{prefix}{lv}" for lv in keep]
    clash = set(names) & set(rest)
    if clash or len(set(names)) != len(names):
        raise ValueError(f"dummy column names clash: {sorted(clash) or names}")
    dummies = [F.coalesce(F.col(column) == F.lit(lv), F.lit(False)).cast(dtype).alias(nm)
               for lv, nm in zip(keep, names)]
    return df.select(*rest, *dummies)


def minmax_fit(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """(min, max) of each column over present values: 2 numbers per column."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        v = clean_double(df, c)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"mn{i}"], row[f"mx{i}"]) for i, c in enumerate(columns)}


def scaler_table(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    """The fitted ranges as rows: column, min, max, scale (max - min, or 1 when equal)."""
    data = []
    for c, (mn, mx) in params.items():
        scale = None if mn is None else ((mx - mn) if mx != mn else 1.0)
        data.append((c, None if mn is None else float(mn), None if mx is None else float(mx), scale))
    return df.sparkSession.createDataFrame(data, "column string, min double, max double, scale double")


def minmax_apply(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    """(x - min) / (max - min), or x - min when max = min; no clipping.

    NULL and NaN become NULL.  Values outside the fitted range leave [0, 1].
    """
    out = {}
    for c, (mn, mx) in params.items():
        v = clean_double(df, c)
        if mn is None:
            out[c] = F.lit(None).cast("double")
        else:
            scale = (mx - mn) if mx != mn else 1.0
            out[c] = (v - F.lit(float(mn))) / F.lit(float(scale))
    return df.withColumns(out)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit on ``df`` and scale it."""
    return minmax_apply(df, minmax_fit(df, columns))
