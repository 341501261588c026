"""The exploration table against a pandas computation from the cleaned listings."""

import hashlib
import math

import numpy as np

from fathom.plans import exploration, listings

COUNTIES = {6037.0: "Los Angeles", 6059.0: "Orange", 6111.0: "Ventura"}


def split_of(key: int) -> str:
    h = int(hashlib.md5(f"333:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32
    return "test" if h < 0.2 else "validate" if h < 0.4 else "train"


def test_explore_train_matches_pandas(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cleaned = listings.wrangle_single_family(spark, folder).toPandas()
    rows = cleaned[cleaned["transactiondate"] < "2018-01-01"].copy()
    rows = rows[[split_of(int(k)) == "train" for k in rows["parcelid"]]]
    rows["inverselogerror"] = 10.0 ** rows["logerror"]
    x = rows["inverselogerror"].dropna().to_numpy()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    kept = rows[(rows["inverselogerror"] > lo) & (rows["inverselogerror"] < hi)]

    got = exploration.explore_train_listings(spark, folder).toPandas()
    assert sorted(got["parcelid"]) == sorted(kept["parcelid"])
    by = got.set_index("parcelid")
    for _, r in kept.head(200).iterrows():
        g = by.loc[r["parcelid"]]
        assert g["county"] == COUNTIES.get(r["fips"])
        assert math.isclose(g["abslogerror"], abs(r["logerror"]), rel_tol=1e-12)
        assert math.isclose(g["inverselogerror"], r["inverselogerror"], rel_tol=1e-12)
