"""Statistics, profiles and features against NumPy and pandas on small tables built here."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fathom.operators import clean, cluster, distributions, features, profile, stats


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 900), "x": rng.normal(size=900).round(2), "y": rng.exponential(size=900).round(2)})
    frame.loc[::17, "x"] = None
    return frame


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame([tuple(None if v != v else v for v in r) for r in table.itertuples(index=False)], "g string, x double, y double").cache()


def test_spearman_of_a_constant_column_is_undefined(spark):
    row = stats.spearman(spark.range(3_000_000).selectExpr("cast(id % 1000 as double) x", "cast(7 as double) y"), "x", "y").first()
    assert row["n"] == 3_000_000 and row["statistic"] is None and row["p_value"] is None and not row["reject"]


def test_spearman_equals_pandas(rows, table):
    ranks = table.dropna()[["x", "y"]].rank()
    assert stats.spearman(rows, "x", "y").first()["statistic"] == pytest.approx(np.corrcoef(ranks["x"], ranks["y"])[0, 1])


def test_levene_counts_listed_groups_without_rows(rows, table):
    row = stats.levene(rows, "g", "x", ["a", "missing"]).first()
    n = int(table[table["g"] == "a"]["x"].count())
    assert (row["n"], row["df1"], row["df2"], row["statistic"], row["reject"]) == (n, 1, n - 2, None, False)


def test_group_ttest(rows, table):
    overall = table["x"].mean()
    for r in stats.group_ttest(rows, F.col("g"), "x").collect():
        own = table[table["g"] == r["segment"]]["x"].dropna()
        assert r["t"] == pytest.approx((own.mean() - overall) / (own.std() / len(own) ** 0.5))


def test_profile_equals_pandas(rows, table):
    got = {r["column"]: r for r in profile.column_profile(rows).collect()}
    for c in ("x", "y"):
        expected = table[c].describe()
        assert [got[c][k] for k in ("non_null", "mean", "std", "min", "q1", "median", "q3", "max")] == pytest.approx(expected.tolist())
    assert (got["g"]["data_type"], got["g"]["mean"], got["x"]["num_rows_missing"]) == ("string", None, int(table["x"].isna().sum()))


def test_histogram_equals_numpy(rows, table):
    got = distributions.histogram(rows, "y").orderBy("bin").collect()
    counts, edges = np.histogram(table["y"], 10)
    assert [r["count"] for r in got] == counts.tolist()
    assert [r["low"] for r in got] == pytest.approx(edges[:-1].tolist())


def test_sequential_fences_use_the_rows_that_are_left(rows, table):
    left = table
    for c in ("x", "y"):
        q1, q3 = left[c].quantile([0.25, 0.75])
        left = left[(left[c] > q1 - 1.5 * (q3 - q1)) & (left[c] < q3 + 1.5 * (q3 - q1))]
    assert clean.iqr_filter_sequential(rows, ["x", "y"]).count() == len(left)


def test_rows_outside_the_fences_are_told_without_a_join(spark):
    df = spark.createDataFrame([(float(v),) for v in [*range(1, 9), 90]] + [(None,)], "x double")
    marked = df.withColumn("inside", clean.inside_sequential_fences(df, ["x"]))
    assert {r["x"]: r["inside"] for r in marked.collect()} == {**{float(v): True for v in range(1, 9)}, 90.0: False, None: False}


def test_held_out_rows_leave_the_scaling_ranges_alone(spark):
    train = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    held_out = spark.createDataFrame([(20.0,), (5.0,), (None,)], "x double")
    scaled = features.minmax_apply(held_out, features.minmax_fit(train, ["x"])).collect()
    assert [r[0] for r in scaled][:2] == [2.0, 0.5] and scaled[2][0] is None


def test_more_than_a_thousand_levels(spark):
    levels = features.category_levels(spark.range(1500).selectExpr("cast(id as string) c"), "c")
    assert len(levels) == 1500


def test_few_points_of_many_fits_are_spread_over_the_cores(spark):
    df = spark.range(2000).selectExpr("cast(id as double) x")
    for centres, parts in ((1, 1), (10_000_000, spark.sparkContext.defaultParallelism)):
        points = cluster.prepared_points(df, ["x"], centres)
        assert points.rdd.getNumPartitions() == parts
        points.unpersist()


def test_fit_that_needs_many_steps_ends_at_a_fixed_point(spark):
    values = np.cumsum(np.linspace(1, 2, 400))
    points = cluster.prepared_points(spark.createDataFrame([(float(v),) for v in values], "x double"), ["x"])
    (centres, _, _), = cluster.batched_lloyd(points, ["x"], [[[values[0]], [values[1]], [values[2]], [values[3]]]])
    points.unpersist()
    nearest = np.abs(values[:, None] - np.ravel(centres)).argmin(axis=1)
    assert np.ravel(centres) == pytest.approx([values[nearest == k].mean() for k in range(4)])
