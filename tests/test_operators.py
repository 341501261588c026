"""Operators on small tables built here, including NULL, NaN, ties and repeated rows,
checked against brute-force computations in plain Python / NumPy."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.functions.columns import round_half_even
from fathom.operators import clean, cluster, features, quantiles, relational, sketches, stats

NAN = float("nan")


def linear_quantile(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    pos = (len(xs) - 1) * p
    lo = math.floor(pos)
    return xs[lo] + (xs[min(lo + 1, len(xs) - 1)] - xs[lo]) * (pos - lo)


def test_quantiles_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (NAN,)], "x double")
    assert quantiles.quantiles_of(df, "x", [0.25, 0.75]) == [1.75, 4.75]


def test_quantiles_match_sorting_with_ties_and_few_bins(spark):
    rnd = random.Random(5)
    vals = [float(rnd.randint(0, 50)) for _ in range(3000)] + [7.0] * 1500
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantiles.quantiles_of(df, "x", probs, bins=3)
    assert got == pytest.approx([linear_quantile(vals, p) for p in probs])


def test_grouped_quantiles_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.gauss(0, 1)) for _ in range(4000)]
    rows += [(g, rnd.gauss(1, 2)) for g in "abc" for _ in range(rnd.randint(1, 40))]
    rows += [("a", None), (None, 3.0), ("d", NAN)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r["g"]: r for r in quantiles.grouped_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    assert set(out) == {"hot", "a", "b", "c"}
    for g, r in out.items():
        vals = [x for k, x in rows if k == g]
        assert r["q0"] == pytest.approx(linear_quantile(vals, 0.25))
        assert r["q1"] == pytest.approx(linear_quantile(vals, 0.5))
        assert r["q2"] == pytest.approx(linear_quantile(vals, 0.75))


def test_latest_per_key_breaks_ties_by_id(spark):
    rows = [(1, "2017-01-02", 10, 0.1), (1, "2017-01-02", 11, 0.2), (1, "2016-12-31", 99, 0.3),
            (2, "2017-05-01", 5, 0.4), (2, "2017-05-01", 5, 0.4), (3, "2017-01-01", 1, None)]
    df = spark.createDataFrame(rows, "parcelid long, transactiondate string, id long, logerror double")
    got = sorted(tuple(r) for r in relational.latest_per_key(df, "parcelid", ["transactiondate", "id"]).collect())
    assert got == [(1, "2017-01-02", 11, 0.2), (2, "2017-05-01", 5, 0.4), (3, "2017-01-01", 1, None)]
    same = sorted(tuple(r) for r in relational.latest_per_key_window(df, "parcelid", ["transactiondate", "id"]).collect())
    assert same == got


def test_order_with_position_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["2017-01-01", "2017-02-01", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, d string").repartition(7)
    out = relational.order_with_position(df, [F.col("d").asc_nulls_first(), F.col("k").asc()])
    got = [(r["position"], r["k"]) for r in out.collect()]
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_split_hash_of_key_seven(spark):
    df = spark.createDataFrame([(7,)], "k long")
    from fathom.functions.columns import split_hash_int
    row = features.train_validate_test(df.withColumn("h", split_hash_int(F.col("k"))), "k").collect()[0]
    assert row["h"] == 1685896123 and row["split"] == "validate"


def test_exact_split_sizes(spark):
    assert features.exact_split_sizes(101) == (60, 20, 21)
    df = spark.range(1, 102).withColumnRenamed("id", "k")
    counts = {r["split"]: r["count"] for r in features.train_validate_test_exact(df, "k").groupBy("split").count().collect()}
    assert counts == {"train": 60, "validate": 20, "test": 21}


def test_sparse_columns_and_rows(spark):
    assert round_half_even(2.5) == 2 and round_half_even(3.5) == 4
    rows = [(1, 1.0, None, "a"), (2, NAN, None, None), (3, 3.0, 1.0, "c"), (4, 4.0, None, "d")]
    df = spark.createDataFrame(rows, "k long, x double, y double, s string")
    kept = clean.drop_sparse_columns(df, 0.5)
    assert kept.columns == ["k", "x", "s"]
    # three columns left: a row needs round(0.75 * 3) = 2 present cells
    ks = sorted(r["k"] for r in clean.drop_sparse_rows(kept, 0.75).collect())
    assert ks == [1, 3, 4]


def test_iqr_filter_is_strict_and_drops_nulls(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, x double")
    q1, q3 = linear_quantile(vals, 0.25), linear_quantile(vals, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    expected = sorted(i for i, v in enumerate(vals) if v is not None and not math.isnan(v) and lo < v < hi)
    assert sorted(r["k"] for r in clean.iqr_filter(df, "x").collect()) == expected
    outliers = clean.iqr_outlier_rows(df, "k", ["x"]).collect()
    assert [(r["k"], r["side"]) for r in outliers] == [(4, "upper")]


def brute_anova(groups):
    allv = [v for g in groups for v in g]
    grand = sum(allv) / len(allv)
    between = sum(len(g) * (np.mean(g) - grand) ** 2 for g in groups)
    within = sum(sum((v - np.mean(g)) ** 2 for v in g) for g in groups)
    return (between / (len(groups) - 1)) / (within / (len(allv) - len(groups)))


def test_anova_and_levene_match_brute_force(spark):
    rnd = random.Random(1)
    data = {"a": [rnd.gauss(0, 1) for _ in range(30)], "b": [rnd.gauss(0.5, 2) for _ in range(20)],
            "c": [rnd.gauss(0, 1) for _ in range(5)] + [5.0, 5.0]}
    rows = [(g, v) for g, vs in data.items() for v in vs] + [("a", None), (None, 1.0), ("b", NAN)]
    df = spark.createDataFrame(rows, "g string, x double")
    a = stats.anova_oneway(df, "g", "x").collect()[0]
    assert a["statistic"] == pytest.approx(brute_anova(list(data.values())))
    assert (a["df1"], a["df2"], a["n"]) == (2, 54, 57)
    dev = [[abs(v - float(np.median(vs))) for v in vs] for vs in data.values()]
    lev = stats.levene(df, "g", "x").collect()[0]
    assert lev["statistic"] == pytest.approx(brute_anova(dev))


def test_p_values_at_known_critical_points(spark):
    # 5% critical values: F(2, 27) = 3.354, t(10) two-sided = 2.228
    df = spark.createDataFrame([(3.354131, 2.0, 27.0, 2.228139, 10.0)], "f double, d1 double, d2 double, t double, v double")
    from fathom.functions import probability as P
    r = df.select(P.f_upper_tail(F.col("f"), F.col("d1"), F.col("d2")).alias("pf"),
                  P.t_two_sided(F.col("t"), F.col("v")).alias("pt")).collect()[0]
    assert r["pf"] == pytest.approx(0.05, abs=1e-5)
    assert r["pt"] == pytest.approx(0.05, abs=1e-5)


def average_rank(vals):
    order = sorted(vals)
    return [order.index(v) + (order.count(v) + 1) / 2 for v in vals]


def test_spearman_matches_ranked_pearson(spark):
    rnd = random.Random(2)
    xs = [float(rnd.randint(0, 20)) for _ in range(300)]
    ys = [x * 0.3 + rnd.gauss(0, 3) for x in xs]
    ys[:50] = [float(round(y)) for y in ys[:50]]
    rows = list(zip(xs, ys)) + [(None, 1.0), (2.0, NAN)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = stats.spearman(df, "x", "y").collect()[0]
    expected = np.corrcoef(average_rank(xs), average_rank(ys))[0, 1]
    assert got["n"] == 300
    assert got["statistic"] == pytest.approx(expected, rel=1e-9)


def test_correlation_matrix_pairwise_complete(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.2, 0.0), (4.0, None, 1.0), (5.0, 9.9, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert set(got) == {("b", "a"), ("c", "a"), ("c", "b")}
    n, r = got[("b", "a")]
    assert n == 4 and r == pytest.approx(np.corrcoef([1, 2, 3, 5], [2.0, 4.1, 6.2, 9.9])[0, 1])


def best_partition_inertia(points, k):
    best = math.inf
    for labels in itertools.product(range(k), repeat=len(points)):
        if len(set(labels)) < k:
            continue
        cost = 0.0
        for c in range(k):
            members = np.array([p for p, lab in zip(points, labels) if lab == c])
            cost += float(((members - members.mean(axis=0)) ** 2).sum())
        best = min(best, cost)
    return best


def test_kmeans_finds_the_optimal_partition_of_a_tiny_set(spark):
    points = [(0.0, 0.0), (0.1, 0.2), (0.2, 0.0), (5.0, 5.0), (5.2, 4.9), (9.0, 0.0), (9.1, 0.3), (0.1, 0.2)]
    df = spark.createDataFrame(points + [(None, 1.0)], "x double, y double")
    fit = cluster.kmeans_fit(df, ["x", "y"], 3, seeds=range(5))
    assert fit.inertia == pytest.approx(best_partition_inertia(points, 3))
    assert sorted(fit.sizes) == [2, 2, 4]


def test_kmeans_weighted_points_equal_rows(spark):
    rnd = random.Random(4)
    pts = [(float(rnd.randint(0, 5)), float(rnd.randint(0, 5))) for _ in range(400)]
    df = spark.createDataFrame(pts, "x double, y double")
    fit = cluster.kmeans_fit(df, ["x", "y"], 4, seeds=range(3))
    centres = np.array(fit.centres)
    arr = np.array(pts)
    d2 = ((arr[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert fit.inertia == pytest.approx(float(d2.min(axis=1).sum()))
    labels = d2.argmin(axis=1)
    for j in range(4):
        assert centres[j] == pytest.approx(arr[labels == j].mean(axis=0))


def test_minmax_scale_constant_and_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (None, 2.0), (NAN, 2.0)], "a double, b double")
    got = [tuple(r) for r in features.minmax_scale(df, ["a", "b"]).collect()]
    assert got == [(0.0, 0.0), (1.0, 0.0), (None, 0.0), (None, 0.0)]


def test_dummy_levels_sorted_by_code_point(spark):
    df = spark.createDataFrame([(1, "Male"), (2, "Female"), (3, None), (4, "female")], "k long, gender string")
    out = features.dummy_encode(df, "gender")
    assert out.columns == ["k", "Male", "female"]
    assert [tuple(r) for r in out.orderBy("k").collect()] == [(1, 1, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)]


def test_approx_fences_within_rank_error(spark):
    rnd = random.Random(8)
    vals = [rnd.expovariate(1.0) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = sketches.approx_fences(df, "x", rank_error=0.001).collect()[0]
    xs = sorted(vals)
    rank = sum(1 for v in xs if v <= r["q1"]) / len(xs)
    assert abs(rank - 0.25) <= 0.002


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_grouped_quantiles_narrow_large_brackets(spark, accuracy):
    rnd = random.Random(21)
    rows = [("hot", float(rnd.randint(0, 3000))) for _ in range(6000)]
    rows += [("hot", 42.0)] * 2000 + [("cold", v) for v in (1.0, 2.0, 3.0, 10.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    out = {r["g"]: r for r in quantiles.grouped_quantiles(df, ["g"], "x", probs, accuracy=accuracy,
                                                           bracket_rows=50).collect()}
    for g in ("hot", "cold"):
        vals = [x for k, x in rows if k == g]
        assert [out[g][f"q{j}"] for j in range(len(probs))] == pytest.approx([linear_quantile(vals, p) for p in probs])


def test_running_totals_across_partitions_with_a_hot_value(spark):
    rows = [(float(v), 1) for v in range(300)] + [(5.0, 1)] * 700
    df = spark.createDataFrame(rows, "x double, w long").groupBy("x").agg(F.sum("w").alias("w")).repartition(9)
    out = {r["x"]: r["running"] for r in relational.running_totals(df, [F.col("x").asc()], "w").collect()}
    expected, run = {}, 0
    for v in range(300):
        run += 701 if v == 5 else 1
        expected[float(v)] = run
    assert out == expected
    ranks = {r["x"]: r["rank"] for r in stats.average_ranks(spark.createDataFrame(rows, "x double, w long"), "x").collect()}
    assert ranks[5.0] == pytest.approx(6 + (701 - 1) / 2) and ranks[299.0] == 1000
