"""Missing-value handling and quartile-fence outlier trimming.

Thresholds use Python's half-to-even rounding (2.5 -> 2), computed on the
driver from one count aggregate.  Fences are q1 - 1.5 IQR and q3 + 1.5 IQR from
exact, linearly interpolated quartiles; a row stays only strictly inside them,
so NULLs, NaN and values on a fence are dropped and a zero IQR drops every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double, is_numeric_type, present, round_half_even
from fathom.operators.quantiles import global_quantiles


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and per-column count of present (not NULL, not NaN) values, in one pass."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(present(df, c)).alias(f"_c{i}") for i, c in enumerate(columns)]).collect()[0]
    return row["_rows"], {c: row[f"_c{i}"] for i, c in enumerate(columns)}


def sparse_column_threshold(rows: int, prop_required: float) -> int:
    return round_half_even(prop_required * rows)


def drop_sparse_columns(df: DataFrame, prop_required: float = 0.5) -> DataFrame:
    """Keep the columns with at least round(prop_required * rows) present values."""
    rows, counts = present_counts(df)
    threshold = sparse_column_threshold(rows, prop_required)
    return df.select(*[c for c in df.columns if counts[c] >= threshold])


def present_cells(df: DataFrame, columns: Sequence[str] | None = None):
    """Number of present cells in each row, over ``columns``."""
    columns = list(columns or df.columns)
    total = F.lit(0)
    for c in columns:
        total = total + present(df, c).cast("int")
    return total


def drop_sparse_rows(df: DataFrame, prop_required: float = 0.75,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows with at least round(prop_required * columns) present cells."""
    columns = list(columns or df.columns)
    threshold = round_half_even(prop_required * len(columns))
    return df.filter(present_cells(df, columns) >= F.lit(threshold))


def handle_missing(df: DataFrame, prop_required_column: float = 0.5,
                   prop_required_row: float = 0.75) -> DataFrame:
    """Drop sparse columns, then sparse rows counted over the surviving columns."""
    kept = drop_sparse_columns(df, prop_required_column)
    return drop_sparse_rows(kept, prop_required_row)


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """(lower, upper) fences from exact quartiles; (None, None) without values."""
    q = global_quantiles(df, [column], [0.25, 0.75])
    q1, q3 = q[(column, 0.25)], q[(column, 0.75)]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def multi_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """Fences of several columns, each over its own values, from one quantile pass."""
    q = global_quantiles(df, list(columns), [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        out[c] = (None, None, None, None) if q1 is None else (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def inside_fences(df: DataFrame, column: str, lower, upper, inclusive: bool = False):
    if lower is None:
        return F.lit(False)
    x = clean_double(df, column)
    if inclusive:
        return (x >= F.lit(lower)) & (x <= F.lit(upper))
    return (x > F.lit(lower)) & (x < F.lit(upper))


def iqr_filter(df: DataFrame, column: str, k: float = 1.5, inclusive: bool = False) -> DataFrame:
    """Keep rows strictly inside the column's fences (``inclusive`` keeps values on them)."""
    lower, upper = iqr_fences(df, column, k)
    return df.filter(inside_fences(df, column, lower, upper, inclusive))


def iqr_filter_sequential(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                          inclusive: bool = False) -> DataFrame:
    """Trim column by column; each column's quartiles use the rows left by the earlier ones."""
    return df.filter(inside_sequential_fences(df, columns, k, inclusive))


def inside_sequential_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                             inclusive: bool = False) -> Column:
    """Whether a row of ``df`` stays when it is trimmed column by column; never NULL.

    The passes cannot be merged, since each fence depends on the previous
    filter.  Each pass collects two numbers and adds them as literals, so the
    result is a cheap condition on the row alone.
    """
    inside = F.lit(True)
    for c in columns:
        if c not in df.columns:
            raise ValueError(f"unknown column {c}")
        if not is_numeric_type(df.schema[c].dataType):
            raise TypeError(f"column {c} is not numeric")
        here = inside_fences(df, c, *iqr_fences(df.filter(inside), c, k), inclusive)
        inside = inside & F.coalesce(here, F.lit(False))
    return inside


def iqr_outlier_rows(df: DataFrame, key: str, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per (key, column) strictly outside that column's fences, with the side.

    Fences are computed for every column over the whole table in one quantile
    pass; the outliers are then found in one more pass.
    """
    fences = multi_fences(df, columns, k)
    items = []
    for c in columns:
        _, _, lo, hi = fences[c]
        if lo is None:
            continue
        x = clean_double(df, c)
        side = F.when(x > F.lit(hi), F.lit("upper")).when(x < F.lit(lo), F.lit("lower"))
        items.append(F.when(side.isNotNull(), F.struct(
            F.lit(c).alias("column"), x.alias("value"), side.alias("side"),
            F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))))
    if not items:
        # No column has values: an empty result with the same columns.
        items = [F.lit(None).cast("struct<column:string,value:double,side:string,"
                                  "lower_fence:double,upper_fence:double>")]
    exploded = df.select(F.col(key), F.explode(F.array(*items)).alias("o")).filter(F.col("o").isNotNull())
    return exploded.select(key, "o.column", "o.value", "o.side", "o.lower_fence", "o.upper_fence")

