"""Jobs over the small data set, checked against brute-force Python over the same tables."""

import collections
import datetime as dt
import json
import os

import pandas as pd
import pytest

from sirocco.plans import payment_reports, topup_reports


@pytest.fixture(scope="module")
def landing_pd(small_dir):
    tables = ["catalog_docs", "party_docs", "sim_docs", "topup_docs", "payment_docs"]
    return pd.concat([pd.read_parquet(os.path.join(small_dir, f"{t}.parquet")) for t in tables])


def _accepted_files(frame):
    """Files whose joined content parses as a JSON array (brute force with the json module)."""
    ok = set()
    for path, g in frame.groupby("filepath", dropna=False):
        if g["record_index"].isna().any():
            continue
        g = g.drop_duplicates(["record_index"]).sort_values("record_index")
        try:
            value = json.loads("[" + ",".join(g["doc"]) + "]")
        except ValueError:
            continue
        if isinstance(value, list):
            ok.add(path)
    return ok


def test_approx_distinct_within_five_percent(spark, small_dir):
    from sirocco.plans.loader import Loader
    from pyspark.sql import functions as F
    loader = Loader(spark, small_dir)
    both = loader.topuplights().select("msisdn", "mvno_id", "created_at", "is_valid").unionByName(
        loader.topupbundles().select("msisdn", "mvno_id", "created_at", "is_valid"))
    exact = {(r["day"], r["mvno_id"]): r["n"] for r in both.filter("is_valid AND msisdn IS NOT NULL").groupBy(
        F.to_date("created_at").alias("day"), "mvno_id").agg(F.count_distinct(F.trim("msisdn")).alias("n")).collect()}
    got = {(r["day"], r["mvno_id"]): r["subscribers"]
           for r in topup_reports.approx_distinct_msisdn_by_mvno_day(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_bounds(spark, small_dir):
    from sirocco.plans.loader import Loader
    loader = Loader(spark, small_dir)
    rows = [r["retailer_id"] for r in loader.topuplights().filter("is_valid").select("retailer_id").collect()]
    rows += [r["retailer_id"] for r in loader.topupbundles().filter("is_valid").select("retailer_id").collect()]
    counts = collections.Counter(rows)
    n = len(rows)
    got = {r["retailer_id"]: r["topups"] for r in topup_reports.approx_heavy_hitter_retailers(spark, small_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in got.items())


def test_reconciliation_statuses(spark, small_dir):
    out = payment_reports.payment_transaction_reconciliation(spark, small_dir).collect()
    assert {r["status"] for r in out} <= {"matched", "missing_transaction", "amount_mismatch"}
    assert all((r["status"] == "missing_transaction") == (r["transaction_amount"] is None) for r in out)


def test_retailer_growth_matches_pandas(spark, small_dir):
    from sirocco.plans.loader import Loader

    rows = Loader(spark, small_dir).topuplights().filter("is_valid").select("retailer_id", "created_at", "amount").toPandas()
    rows["month"] = rows["created_at"].dt.to_period("M").dt.to_timestamp().dt.date
    monthly = (rows.groupby(["retailer_id", "month"], dropna=False)["amount"].agg(["sum", "count"])
               .reset_index().sort_values(["retailer_id", "month"]))
    monthly["retailer_id"] = monthly["retailer_id"].astype(object).where(monthly["retailer_id"].notna(), None)
    want = {}
    prev = {}
    for r in monthly.itertuples(index=False):
        p = prev.get(r.retailer_id)
        growth = None if p is None or p[1] <= 0 else r[2] / p[1] - 1
        want[(r.retailer_id, r.month)] = (round(r[2], 4), r[3], p[0] if p else None,
                                          None if growth is None else round(growth, 6))
        prev[r.retailer_id] = (r.month, r[2])
    got = {
        (r["retailer_id"], r["month"]): (round(r["amount"], 4), r["topups"], r["previous_month"],
                                         None if r["growth"] is None else round(r["growth"], 6))
        for r in topup_reports.retailer_monthly_growth(spark, small_dir).collect()
    }
    assert got == want


def test_bundle_shares_sum_to_one_per_month(spark, small_dir):
    rows = topup_reports.mvno_monthly_bundle_share(spark, small_dir).toPandas()
    daily = topup_reports.daily_bundle_revenue_by_mvno(spark, small_dir).toPandas()
    assert abs(rows["revenue"].sum() - daily["revenue"].sum()) < 1e-6
    assert rows["topups"].sum() == daily["topups"].sum()
    for _, g in rows.groupby("month"):
        if g["revenue"].sum() > 0:
            assert abs(g["share"].sum() - 1) < 1e-9


def test_retailer_dormancy_matches_pandas(spark, small_dir):
    from sirocco.plans.loader import Loader

    rows = topup_reports._both_topups(Loader(spark, small_dir)).toPandas()
    as_of = rows["created_at"].max()
    want = {}
    for rid, g in rows[rows["retailer_id"].notna()].groupby("retailer_id"):
        idle = int((as_of - g["created_at"].max()) // pd.Timedelta(days=1))
        if idle >= 30:
            air = g[g["kind"] == "airtime"]
            subs = g["msisdn"].dropna().str.strip(" ").nunique()
            want[rid] = (len(air), round(air["amount"].sum(), 4), len(g) - len(air), subs, idle)
    got = {
        r["retailer_id"]: (r["airtime_topups"], round(r["airtime_amount"], 4), r["bundle_topups"],
                           r["subscribers"], r["days_dormant"])
        for r in topup_reports.retailer_dormancy(spark, small_dir).collect()
    }
    assert got == want


def test_dormancy_threshold_and_reference_time(spark):
    t = dt.datetime
    schema = "retailer_id string, kind string, amount double, msisdn string, created_at timestamp_ntz"
    rows = spark.createDataFrame([
        ("a", "airtime", 5.0, " 216", t(2024, 1, 1, 12)),
        ("a", "bundle", None, "216", t(2024, 1, 2, 12)),
        ("b", "airtime", 1.0, None, t(2024, 1, 31, 12)),
        ("c", "airtime", 2.0, "9", t(2024, 2, 1, 11, 59)),
        (None, "airtime", 3.0, "7", t(2024, 2, 1, 12)),
    ], schema)
    out = {r["retailer_id"]: r for r in topup_reports.dormant_retailers(rows, 1).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["days_dormant"] == 30 and out["a"]["subscribers"] == 1
    assert (out["a"]["airtime_topups"], out["a"]["bundle_topups"], out["a"]["airtime_amount"]) == (1, 1, 5.0)
    assert out["b"]["days_dormant"] == 1 and out["b"]["subscribers"] == 0
    assert out["b"]["as_of"] == t(2024, 2, 1, 12)
