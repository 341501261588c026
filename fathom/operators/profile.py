"""Table profiles: shape, types, missing values, frequencies and summaries.

Missing-value counts are one aggregate over all columns.  Numeric summaries
and quartiles are counted inside the tasks, all columns together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.columns import clean_double, is_numeric_type, missing, present
from fathom.operators.summaries import summarise

QUARTILES = (0.25, 0.5, 0.75)


def _spark(df: DataFrame):
    return df.sparkSession


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, column, data_type, non_null, rows, n_columns."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(present(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)]).collect()[0]
    data = [(i + 1, c, df.schema[c].dataType.simpleString(), row[f"_c{i}"], row["_rows"], len(cols))
            for i, c in enumerate(cols)]
    return _spark(df).createDataFrame(
        data, "ordinal int, column string, data_type string, non_null bigint, rows bigint, n_columns int")


def numeric_column_list(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Numeric columns (integer, decimal, floating) less ``exclude``, with 1-based ordinals."""
    data = [(f.name, i + 1) for i, f in enumerate(df.schema.fields)
            if is_numeric_type(f.dataType) and f.name not in set(exclude)]
    return _spark(df).createDataFrame(data, "column string, ordinal int")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each present value, most frequent first."""
    return (df.filter(present(df, column)).groupBy(column).count()
            .orderBy(F.col("count").desc(), F.col(column).asc()))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(present(df, column)).select(column).distinct()


def group_means(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per present group: n and mean of ``value``, beside the overall mean of all rows.

    Rows are added up once by group, those without a group together, and the
    overall mean follows from these few sums.
    """
    v = clean_double(df, value)
    key = F.when(present(df, group), F.col(group)).alias(group)
    per = df.groupBy(key).agg(F.count(v).alias("n"), F.sum(v).alias("_sum")).checkpoint()
    overall = per.agg(F.try_divide(F.sum("_sum"), F.sum("n"))).first()[0]
    return (per.where(F.col(group).isNotNull())
            .select(group, "n", F.try_divide("_sum", "n").alias("mean"), F.lit(overall).cast("double").alias("overall_mean")))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """One row per column: num_rows_missing and percent_rows_missing (0-100)."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]).collect()[0]
    rows = row["_rows"]
    data = [(c, row[f"_m{i}"], (100.0 * row[f"_m{i}"] / rows) if rows else None) for i, c in enumerate(cols)]
    return _spark(df).createDataFrame(data, "column string, num_rows_missing bigint, percent_rows_missing double")


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Distribution of missing cells per row: one row per count that occurs."""
    cols = df.columns
    n_missing = F.lit(0)
    for c in cols:
        n_missing = n_missing + missing(df, c).cast("int")
    counted = df.select(n_missing.alias("num_cols_missing")).groupBy("num_cols_missing").count()
    return counted.select(
        F.col("num_cols_missing").cast("int"),
        (F.col("num_cols_missing") * 100.0 / F.lit(len(cols))).alias("percent_cols_missing"),
        F.col("count").cast("long"))


def describe(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (n-1), min, q1, median, q3, max of each numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in set(exclude)]
    columns = list(columns)
    data = [(c, s.n, s.mean, s.std, s.min, *(s.quantiles[p] for p in QUARTILES), s.max) for c, s in summarise(df, columns, QUARTILES).items()]
    return _spark(df).createDataFrame(
        data, "column string, count bigint, mean double, std double, min double, q1 double, "
              "median double, q3 double, max double")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, missing counts and numeric summaries of every column, one row each.

    The row count and present counts come from one aggregate, the summaries of
    the numeric columns from counts inside the tasks.
    """
    cols = df.columns
    numeric = [c for c in cols if is_numeric_type(df.schema[c].dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(present(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).collect()[0]
    known = summarise(df, numeric, QUARTILES)
    rows = row["_rows"]
    data = []
    for i, c in enumerate(cols):
        nn = row[f"_c{i}"]
        stats = [None] * 7
        if c in numeric:
            s = known[c]
            stats = [s.mean, s.std, s.min, *(s.quantiles[p] for p in QUARTILES), s.max]
        data.append((c, df.schema[c].dataType.simpleString(), rows, nn, rows - nn,
                     (100.0 * (rows - nn) / rows) if rows else None, *stats))
    return _spark(df).createDataFrame(
        data, "column string, data_type string, rows bigint, non_null bigint, num_rows_missing bigint, "
              "percent_rows_missing double, mean double, std double, min double, q1 double, median double, "
              "q3 double, max double")
