"""Streaming jobs, keyed upserts and stored extracts on small record sets built here."""

import os

import pytest

from rows import assert_same_rows
from fathom.operators import relational
from fathom.plans import merges
from fathom.sources import files, store
from fathom.sources.validate import SALE_SCHEMA, check_sales
from fathom.streaming import sales as streams

FIRST = [(1, 10, 0.1, "2017-01-05"), (2, 11, -0.2, "2017-02-01"), (3, 10, 0.3, "2017-03-01")]
# A late record (older date, new id), a same-day tie won by the greater id, and a re-sent copy.
SECOND = [(4, 10, 0.9, "2016-12-31"), (5, 11, 0.5, "2017-02-01"), (3, 10, 0.3, "2017-03-01"),
          (6, 12, 0.0, "2017-03-01")]


def land(spark, folder, rows):
    spark.createDataFrame(rows, SALE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, tmp_path, start):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    land(spark, landing, FIRST)
    start(streams.sale_stream(spark, landing, 1), table, checkpoint).awaitTermination()
    land(spark, landing, SECOND)
    start(streams.sale_stream(spark, landing, 1), table, checkpoint).awaitTermination()
    return streams.read_result(spark, table)


def test_latest_sale_stream_resumes_and_ignores_copies(spark, tmp_path):
    out = run_twice(spark, tmp_path, streams.latest_sale_per_parcel)
    got = out.select("id", "parcelid", "logerror", "transactiondate").collect()
    assert_same_rows(got, [(3, 10, 0.3, "2017-03-01"), (5, 11, 0.5, "2017-02-01"), (6, 12, 0.0, "2017-03-01")])


def test_daily_counts_stream_counts_late_records_and_copies(spark, tmp_path):
    out = run_twice(spark, tmp_path, streams.daily_sale_counts)
    rows = FIRST + SECOND
    expected = {}
    for _, _, e, d in rows:
        expected.setdefault(d, []).append(e)
    assert_same_rows(out.select("transactiondate", "sales", "mean_logerror").collect(),
                     [(d, len(v), sum(v) / len(v)) for d, v in expected.items()])


def test_zip_stats_stream(spark, tmp_path):
    parcels = spark.createDataFrame([(10, 9001.0), (11, 9001.0), (12, None)], "parcelid long, regionidzip double")
    out = run_twice(spark, tmp_path, lambda s, t, c: streams.zip_error_stats(s, parcels, t, c))
    vals = [e for _, p, e, _ in FIRST + SECOND if p in (10, 11)]
    mean = sum(vals) / len(vals)
    var = sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)
    assert_same_rows(out.select("regionidzip", "n", "mean", "var").collect(), [(9001.0, len(vals), mean, var)])


def listing_inputs(spark):
    parcels = spark.createDataFrame(
        [(p, float(p % 3), 261) for p in (10, 11, 12)],
        "parcelid long, bathroomcnt double, propertylandusetypeid long")
    lookup = spark.createDataFrame([(261, "Single Family Residential")],
                                   "propertylandusetypeid long, propertylandusedesc string")
    return parcels, [(lookup, "propertylandusetypeid")]


def test_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path, monkeypatch):
    parcels, lookups = listing_inputs(spark)
    columns = ["parcelid", "bathrooms", "logerror", "transactiondate", "propertylandusedesc"]
    monkeypatch.setattr(merges.listings, "LISTING_COLUMNS", columns)
    path = str(tmp_path / "listings")
    first = spark.createDataFrame(FIRST, SALE_SCHEMA)
    batch = spark.createDataFrame(SECOND, SALE_SCHEMA)
    merges.store_listings(spark, path, parcels, first, lookups, buckets=4)
    merges.merge_sales(spark, path, parcels, batch, lookups, buckets=4)
    once = merges.read_listings(spark, path).collect()
    versions = store.read_manifest(spark, path)
    merges.merge_sales(spark, path, parcels, batch, lookups, buckets=4)
    assert store.read_manifest(spark, path) == versions  # nothing is written again
    twice = merges.read_listings(spark, path).collect()
    full = merges.listing_rows(parcels, first.unionByName(batch), lookups).select(*columns).collect()
    assert_same_rows(once, full)
    assert_same_rows(twice, full)
    assert sorted(r["parcelid"] for r in once) == [10, 11, 12]


def test_stored_extract_reused_and_rebuilt_when_incomplete(spark, tmp_path):
    path = str(tmp_path / "extract")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.cached_parquet(spark, path, build).count() == 5
    assert store.cached_parquet(spark, path, build).count() == 5
    assert len(calls) == 1
    os.remove(os.path.join(path, "_SUCCESS"))
    assert store.cached_parquet(spark, path, build).count() == 5
    assert len(calls) == 2


def test_checked_sales_reasons(spark):
    # Made-up sale records with one failure of each kind.
    rows = [(1, 10, 0.1, "2017-01-05"), (2, 10, 0.1, "2017-02-30"), (3, 10, float("nan"), "2017-01-01"),
            (4, 99, 0.2, "2017-01-01"), (None, 10, 0.1, "2017-01-01"), (6, 10, float("inf"), None),
            (7, 10, 0.3, "17-01-01")]
    sales = spark.createDataFrame(rows, SALE_SCHEMA)
    keys = spark.createDataFrame([(10,)], "parcelid long")
    got = {r["id"]: r["reason"] for r in check_sales(sales, keys).collect()}
    assert got == {1: None, 2: "bad_date", 3: "bad_error", 4: "unknown_parcel", None: "null_field",
                   6: "null_field", 7: "bad_date"}


def test_lookups_above_the_size_limit_are_not_broadcast(spark):
    big, lookup = spark.range(100), spark.range(10).selectExpr("id", "id as label")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = relational.left_lookup_joins(big, [(lookup, "id")])
        assert joined.count() == 100
        assert "broadcast" not in joined._jdf.queryExecution().executedPlan().toString().lower()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def later(df):
    return relational.latest_per_key(df, "k", ["v"])


def test_upsert_stopped_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    store.write_keyed(spark.range(40).selectExpr("id as k", "0 as v"), path, "k", 8)
    new = spark.createDataFrame([(3, 1), (99, 1)], "k long, v int")
    with monkeypatch.context() as stop:
        stop.setattr(store, "publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert(spark, path, new, "k", 8, later)
    assert sorted(map(tuple, store.read_keyed(spark, path).collect())) == [(k, 0) for k in range(40)]
    store.upsert(spark, path, new, "k", 8, later)
    expected = {k: 0 for k in range(40)} | {3: 1, 99: 1}
    assert dict(map(tuple, store.read_keyed(spark, path).collect())) == expected


def test_full_buckets_split_and_lose_nothing(spark, tmp_path, monkeypatch):
    path, expected = str(tmp_path / "table"), {}
    for batch in range(4):  # each is larger than the table before, and repeats some of its keys
        rows = {k: batch for k in range(50 * batch, 50 * batch + 60 * 2**batch)}
        expected |= rows
        new = spark.createDataFrame(list(rows.items()), "k long, v int")
        if batch == 3:
            with monkeypatch.context() as stop:
                stop.setattr(store, "publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError, match="stopped"):
                    store.upsert(spark, path, new, "k", None, later, room=50)
        for _ in range(2):
            store.upsert(spark, path, new, "k", 1, later, room=50)
        assert sorted(map(tuple, store.read_keyed(spark, path).collect())) == sorted(expected.items())
    held = store.read_manifest(spark, path)
    assert len(held) >= len(expected) / 50 and max(h["rows"] for h in held.values()) <= 60
    assert sum(h["rows"] for h in held.values()) == len(expected)


def test_keyed_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    store.write_keyed(spark.createDataFrame([], "k long, v int"), path, "k")
    assert store.read_keyed(spark, path).count() == 0
    store.upsert(spark, path, spark.createDataFrame([(1, 2)], "k long, v int"), "k", None, later)
    assert store.read_keyed(spark, path).collect() == [(1, 2)]


def test_small_batch_leaves_other_buckets_untouched(spark, tmp_path):
    path = str(tmp_path / "table")
    store.write_keyed(spark.range(200).selectExpr("id as k", "0 as v"), path, "k", 16)
    before = store.read_manifest(spark, path)
    store.upsert(spark, path, spark.createDataFrame([(5, 1)], "k long, v int"), "k", 16, later)
    after = store.read_manifest(spark, path)
    assert sum(before[b] != after[b] for b in before) == 1


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, ' a "b", c ')]
    files.csv_sink(spark.createDataFrame(rows, "k int, t string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, files.csv_scan(spark, str(tmp_path / "csv"), "k int, t string").collect())) == rows
