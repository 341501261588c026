"""Reports per column, cluster and segment against pandas and NumPy on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from rows import assert_same_rows
from test_exploration import split_of

from fathom.operators import cluster, distributions, profile, regression, stats
from fathom.operators.summaries import summarise
from fathom.plans import exploration, listings, mall, parcels


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def base(spark, folder):
    rows = exploration.exploration_base(spark, folder).toPandas()
    return rows.assign(split=[split_of(int(k)) for k in rows["parcelid"]])


def test_summaries_of_odd_columns(spark):
    nan, inf = math.nan, math.inf
    rows = [(1.5, -0.0, None, 7, 1e300), (nan, 0.0, None, 7, -5e-324), (-2.0, 3.0, nan, 7, 0.0), (1.5, -3.0, None, None, -1e300)]
    df = spark.createDataFrame(rows, "a double, b double, none double, same int, wide double")
    got = summarise(df, df.columns, [0.25, 0.5], bins=4)
    for c, values in zip(df.columns, zip(*rows, strict=True), strict=True):
        x = np.array([v for v in values if v is not None and not math.isnan(v)], float)
        assert got[c].n == len(x)
        if len(x):
            assert (got[c].min, got[c].max) == (x.min(), x.max()) and got[c].mean == pytest.approx(x.mean(), abs=1e-12)
            assert list(got[c].quantiles.values()) == pytest.approx(np.quantile(x, [0.25, 0.5]).tolist())
    assert got["none"].quantiles == {0.25: None, 0.5: None} and got["same"].std == 0
    assert summarise(spark.createDataFrame([(inf,), (1.0,)], "x double"), ["x"], [0.0])["x"].quantiles == {0.0: 1.0}


def test_describe_matches_pandas(spark, folder):
    got = parcels.parcel_describe(spark, folder).toPandas().set_index("column")
    table = pd.read_parquet(f"{folder}/parcel_attributes.parquet").select_dtypes("number").drop(columns="parcelid")
    expected = table.describe().T.set_axis(["count", "mean", "std", "min", "q1", "median", "q3", "max"], axis=1)
    pd.testing.assert_frame_equal(got[expected.columns].astype(float), expected, rtol=1e-9, check_names=False)
    info = {r["column"]: r["non_null"] for r in parcels.parcel_table_info(spark, folder).collect()}
    assert {c: info[c] for c in table} == table.count().to_dict()
    assert {r["column"] for r in parcels.parcel_numeric_columns(spark, folder).collect()} == set(table)


def test_correlations_match_pandas(spark, folder):
    rows = exploration.explore_train_listings(spark, folder).toPandas().reindex(columns=exploration.CORRELATION_COLUMNS).astype(float)
    expected = rows.corr()
    for r in exploration.listing_correlation_matrix(spark, folder).collect():
        r_expected = expected.loc[r["col_a"], r["col_b"]]
        assert r["n"] == rows[[r["col_a"], r["col_b"]]].dropna().shape[0]
        assert r["r"] is None and math.isnan(r_expected) or r["r"] == pytest.approx(r_expected, abs=1e-9)


def test_columns_equal_on_the_rows_of_a_pair_have_no_correlation(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.7, None), (None, 3.0)], "a double, b double")
    assert stats.correlation_matrix(df, ["a", "b", "absent"]).collect() == [("b", "a", 3, None), ("absent", "a", 0, None), ("absent", "b", 0, None)]


def test_linear_model_is_the_least_squares_fit(spark, folder, base):
    features = [c for c in exploration.MODEL_FEATURES if c in base]
    rows = base[["split", "logerror", *features]].dropna()
    x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
    x[:, 1:] = (x[:, 1:] - x[:, 1:].mean(axis=0)) / x[:, 1:].std(axis=0)
    train, y = (rows["split"] == "train").to_numpy(), rows["logerror"].to_numpy()
    error = (y - x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]) ** 2
    plain = (y - y[train].mean()) ** 2
    expected = [(s, int(m.sum()), math.sqrt(error[m].mean()), math.sqrt(plain[m].mean())) for s in ("train", "validate", "test") for m in [(rows["split"] == s).to_numpy()]]
    assert_same_rows(exploration.logerror_linear_model(spark, folder).collect(), expected, rel=1e-7)


def test_linear_model_of_dependent_features(spark):
    rows = [("train", 3.0 * k + 1, float(k), 2.0 * k, 5.0) for k in range(20)] + [("test", 7.0, 2.0, 4.0, 5.0), ("test", math.inf, 1.0, 2.0, 5.0), ("test", 1.0, None, 2.0, 5.0)]
    df = spark.createDataFrame(rows, "part string, y double, a double, b double, same double")
    got = {r["part"]: r for r in regression.model_errors(df, "part", "y", ["a", "b", "same"], df["part"] == "train").collect()}
    assert got["test"]["n"] == 1 and all(r["rmse"] < 1e-9 for r in got.values())
    nothing = regression.model_errors(df, "part", "y", ["a"], df["part"] == "none").collect()
    assert {(r["rmse"], r["baseline_rmse"]) for r in nothing} == {(None, None)}


def cells_of(x, y):
    """The occupied cells of a ten by ten grid over the range of both."""
    bins = []
    for v in (x, y):
        low, high = (v.min(), v.max()) if v.min() < v.max() else (v.min() - 0.5, v.max() + 0.5)
        bins.append(1 + (v[:, None] >= [low + k * ((high - low) / 10) for k in range(1, 10)]).sum(axis=1))
    return pd.Series(list(zip(*bins, strict=True))).value_counts().to_dict()


def test_scatter_of_every_column(spark, folder):
    rows = exploration.explore_train_listings(spark, folder).toPandas()
    rows = rows[rows["regionidzip"].notna()]
    expected = {}
    for c in exploration.CORRELATION_COLUMNS:
        if c in rows and rows[c].notna().any():
            own = rows[[c, "abslogerror"]].dropna().astype(float).to_numpy()
            expected |= {(c, *map(int, cell)): n for cell, n in cells_of(own[:, 0], own[:, 1]).items()}
    assert {tuple(r)[:3]: r["count"] for r in exploration.abs_error_scatter_by_column(spark, folder).collect()} == expected


def test_scatter_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None)], "x double, y double")
    assert distributions.column_scatters(df, ["x", "absent"], "y").count() == 0


def test_stored_join_and_means_by_zip(spark, folder):
    table = pd.read_parquet(f"{folder}/parcel_transactions.parquet").merge(pd.read_parquet(f"{folder}/parcel_attributes.parquet", columns=["parcelid", "regionidzip", "fips"]), on="parcelid")
    got = parcels.parcel_error_join(spark, folder).toPandas()
    assert sorted(got["id"]) == sorted(table["id"]) and got["tract"].dropna().str.len().eq(6).all()
    counties = table.set_index("id")["fips"].map({6037.0: "Los Angeles", 6059.0: "Orange", 6111.0: "Ventura"})
    assert got.set_index("id")["county"].dropna().to_dict() == counties.dropna().to_dict()
    means = table.groupby("regionidzip")["logerror"].agg(["size", "mean"])
    assert_same_rows(parcels.zip_error_means(spark, folder).collect(), [(z, int(n), m, table["logerror"].mean()) for z, n, m in means.itertuples()])


def test_flagged_zips_are_tested_on_held_out_rows(spark, folder, base):
    flagged = {r["segment"] for r in exploration.zip_error_bias(spark, folder).where("reject").collect()}
    inverse = 10 ** base["logerror"]
    q1, q3 = np.quantile(inverse[base["split"] == "train"], [0.25, 0.75])
    used = base[(base["split"] == "validate") & (inverse > q1 - 1.5 * (q3 - q1)) & (inverse < q3 + 1.5 * (q3 - q1)) & base["regionidzip"].notna()]
    got = {r["segment"]: r for r in exploration.zip_error_bias_holdout(spark, folder).collect()}
    assert got.keys() == flagged
    for zip_code, r in got.items():
        x = used.loc[used["regionidzip"] == float(zip_code), "logerror"]
        assert r["n"] == len(x) and r["overall_mean"] == pytest.approx(used["logerror"].mean())
        if len(x) > 1 and x.std() > 0:
            assert r["t"] == pytest.approx((x.mean() - used["logerror"].mean()) / (x.std() / math.sqrt(len(x)))) and r["confirmed"] == (r["p_value"] < 0.05)
        else:
            assert (r["t"], r["p_value"], r["confirmed"]) == (None, None, False)


def test_clusters_by_place_are_a_fixed_point(spark, folder, base):
    rows = base[base["split"] == "train"].dropna(subset=exploration.PLACE_AND_VALUE)
    x = rows[exploration.PLACE_AND_VALUE].to_numpy(float)
    scale = x.max(axis=0) - x.min(axis=0)
    got = exploration.listing_cluster_errors(spark, folder).orderBy("cluster").toPandas()
    centres = got[exploration.PLACE_AND_VALUE].to_numpy()
    nearest = (((x[:, None] - centres) / scale) ** 2).sum(axis=2).argmin(axis=1)
    assert np.bincount(nearest).tolist() == got["size"].tolist() and (np.diff(centres[:, 0]) >= 0).all()
    for k in range(5):
        assert np.allclose(x[nearest == k].mean(axis=0), centres[k]) and rows["logerror"][nearest == k].mean() == pytest.approx(got["mean_logerror"][k])


def test_customer_scatter_has_the_same_cells_for_both_scalings(spark, folder):
    rows = pd.read_parquet(f"{folder}/mall_customers.parquet").dropna(subset=mall.MEASURES)
    expected = {tuple(map(int, cell)): n for cell, n in cells_of(rows["annual_income"].to_numpy(float), rows["spending_score"].to_numpy(float)).items()}
    got = mall.mall_cluster_scatter(spark, folder).toPandas()
    for _, own in got.groupby("scaling"):
        assert own.groupby(["x_bin", "y_bin"])["count"].sum().to_dict() == expected and set(own["cluster"]) == set(range(5))


def test_nearest_centre_and_shares(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (4.9, "b"), (9.0, "b"), (5.0, "a")], "x double, label string")
    assigned = cluster.assign(df, ["x"], [[0.0], [10.0]])
    assert sorted(map(tuple, cluster.cluster_vs_label(assigned, "cluster", "label").collect())) == [(0, "a", 3, 0.75), (0, "b", 1, 0.25), (1, "b", 1, 1.0)]


def test_profile_is_stored_once(spark, folder):
    first, path = listings.stored_profile(spark, folder)
    segment = listings.single_family_segment(spark, folder)
    assert first.count() == len(segment.columns) and listings.stored_profile(spark, folder)[1] == path
    assert_same_rows(first.collect(), profile.column_profile(segment).collect())
