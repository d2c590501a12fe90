"""Reports over a small landing area built here, whose figures are worked out by hand."""

import datetime as dt
import json

import pytest
from helpers import LANDING_DDL
from pyspark.sql import functions as F

from sirocco.operators.graph import connected_components
from sirocco.plans import hierarchy, integrity, topup_reports, user_transform
from sirocco.plans.loader import Loader
from sirocco.session import scratch_dir
from sirocco.sinks import tables


def ms(day, hour=12):
    """Epoch milliseconds, as text, of an hour that is one later in local time."""
    at = dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.UTC)
    return str(int(at.timestamp() * 1000))


SEEN = {"first_seen_date": int(ms("2024-01-01")), "ingestion_date": int(ms("2024-01-01")), "source_system": "made up"}
BUNDLE = {"bundleId": 7, "content": {"sms": 5, "data": {"amount": 2000, "unit": "Megabytes"}}, "validity": {"number": 3}}
FILES = {
    ("payapp_db", "bundles"): [
        {"_id": "b1", "name": "One", "price": {"amount": 7}, "price_history": [{"price": 5, "date": "2023-01-01"}], "createdAt": ms("2023-09-01"), **BUNDLE},
        {"_id": "b2", "name": "Two", "price": {"amount": 3}, "createdAt": ms("2023-11-01"), **BUNDLE},
    ],
    ("pos_db", "regions"): [{"_id": "g1", "city": " Sousse", "region": "Sahel"}, {"_id": "g2", "city": "SOUSSE ", "region": "Coast"}],
    ("payapp_db", "topupbundles"): [
        {"_id": f"tb{i}", "retailer": "r1", "SIM": "s1", "MSISDN": "1 ", "bundle": b, "createdAt": ms(day)}
        for i, (b, day) in enumerate([("b1", "2023-09-10"), ("b1", "2023-11-10"), ("b2", "2023-10-20"), ("b2", "2023-12-01"), ("bx", "2023-12-02")])
    ],
    ("payapp_db", "topuplights"): [
        {"_id": "t1", "retailer": "r1", "SIM": "s1", "MSISDN": "1", "reloadAmount": {"amount": 2.5}, "createdAt": ms("2023-08-01")},
        {"_id": "t2", "retailer": "r1", "SIM": "s2", "MSISDN": "2", "reloadAmount": {"amount": 4}, "createdAt": ms("2023-08-05")},
        {"_id": "t3", "retailer": "r2", "SIM": "s2", "MSISDN": "2", "reloadAmount": {"amount": 10}, "createdAt": ms("2023-09-05")},
        {"_id": "t4", "retailer": "r2", "SIM": "s2", "reloadAmount": {"amount": "10"}, "createdAt": ms("2023-09-05")},
        {"_id": "t5", "retailer": "blocked", "SIM": "s2", "reloadAmount": {"amount": 99}, "createdAt": ms("2023-09-05")},
        5,
    ],
    ("payapp_db", "sims"): [
        {"_id": s, "ICCID": f"1{s}", "SN": s, "MSISDN": s, "IMSI": s, "mvno": "m", "status": "active", "activation_date": ms(day)}
        for s, day in (("s1", "2023-08-02"), ("s2", "2023-08-01"), ("s3", "2023-08-01"))
    ],
    ("pos_db", "contracts"): [{"_id": "c1", "Status": "signed", "SIM": "s1"}, {"_id": "c2", "Status": "Signed"}, {"_id": "c3"}, "text"],
    ("payapp_db", "wholesalers"): [{"_id": "w", "user": "uw"}],
    ("payapp_db", "retailers"): [{"_id": "r1", "user": "u1", "wholesaler": "w"}, {"_id": "r2", "user": "u2", "wholesaler": "w"}],
    ("payapp_db", "users"): [{"_id": "uw", "firstName": "A", "lastName": "B", "username": "w", "shopName": "Big", "createdAt": int(ms("2023-01-01"))}],
    ("pos_db", "shops"): [{"_id": "o1", "name": "Outlet", "owner": "r1", "gouvernorat": "sousse"}],
}
TABLES = {"catalog_docs": ("bundles", "regions"), "topup_docs": ("topupbundles", "topuplights"), "sim_docs": ("sims", "contracts"),
          "party_docs": ("wholesalers", "retailers", "users"), "payment_docs": (), "outlet_docs": ("shops",)}


@pytest.fixture(scope="module")
def area(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("area"))
    landed = dt.datetime(2024, 1, 2)
    for table, collections in TABLES.items():
        rows = [
            (f"landing/{db}/{name}/1.json", db, name, i, landed, json.dumps({**SEEN, **d} if isinstance(d, dict) else d))
            for (db, name), docs in FILES.items() if name in collections for i, d in enumerate(docs)
        ]
        spark.createDataFrame(rows, LANDING_DDL).write.parquet(f"{root}/{table}.parquet")
    spark.createDataFrame([("blocked", landed, None)], "retailer_id string, blocked_at timestamp, reason string").write.parquet(f"{root}/retailer_blocklist.parquet")
    spark.createDataFrame([], "old_bundle_id string, new_bundle_id string, effective_from timestamp").write.parquet(f"{root}/bundle_successors.parquet")
    tracked = [(db, name, "True", "") for db, name in FILES]
    spark.createDataFrame(tracked, "database_name string, collection_name string, analysis_related string, last_update string").write.parquet(f"{root}/tracked_collections.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_topups_get_the_price_of_their_time(spark, area):
    priced = topup_reports.price_topup_bundles(spark, area)
    assert rows(priced, "id", "price") == [("tb0", 5.0), ("tb1", 7.0), ("tb2", None), ("tb3", 3.0), ("tb4", None)]


def test_retailer_summary(spark, area):
    summary = topup_reports.retailer_topup_summary(spark, area)
    assert rows(summary, "retailer_id", "airtime_topups", "airtime_amount", "bundle_topups", "subscribers") == [("r1", 2, 6.5, 5, 2), ("r2", 1, 10.0, 0, 1)]
    first = {r["retailer_id"]: r["first_at"] for r in summary.collect()}
    assert first["r1"] == dt.datetime(2023, 8, 1, 13)


def test_revenue_rolls_up_to_the_wholesaler(spark, area):
    rolled = hierarchy.wholesaler_revenue_rollup(spark, area)
    assert rows(rolled, "id", "own_amount", "total_amount", "total_topups") == [("r1", 6.5, 6.5, 2), ("r2", 10.0, 10.0, 1), ("w", 0.0, 16.5, 3)]


def test_revenue_by_region_of_the_outlet(spark, area):
    found = topup_reports.region_topup_revenue(spark, area)
    assert rows(found, "month", "region", "topups", "revenue") == [(dt.date(2023, 8, 1), "Coast", 2, 6.5), (dt.date(2023, 9, 1), None, 1, 10.0)]


def test_a_users_transform_writes_its_tables(spark, area):
    assert rows(user_transform.load_contracts(spark, area), "table_name", "id", "sim_id", "is_valid") == [
        ("open_contracts", "c2", None, True), ("open_contracts", "c3", None, True), ("signed_contracts", "c1", "s1", True)]
    namespace, warehouse = "transform_test", scratch_dir(spark, "transform-test")
    tables.create_namespace(spark, namespace, warehouse)
    fails = lambda docs: {"good": docs.select("doc"), "bad": docs.select(F.raise_error(F.lit("no such rule")).cast("string").alias("x"))}
    assert user_transform.load_with(Loader(spark, area), "pos_db", "contracts", fails, namespace, warehouse) == {}
    kept = spark.read.json(f"{warehouse}/_failed/contracts").collect()
    assert len(kept) == 3 and all("no such rule" in r["error"] for r in kept)
    assert spark.sql(f"SHOW TABLES IN {namespace}").isEmpty()


def test_a_fatal_document_can_take_its_file_along(spark, area):
    assert Loader(spark, area).topuplights().count() == 4
    assert Loader(spark, area, fatal_scope="file").topuplights().count() == 0


def test_references_without_a_row(spark):
    frame = lambda values, ddl: spark.createDataFrame(values, ddl)
    made = {"p": frame([("a",), ("a",), ("5",), (None,)], "id string"),
            "c": frame([("a", 5.0), ("", None), (None, 6.5), ("x", 7.0), ("x", 7.0)], "ref string, number double")}
    found = integrity.check_references(made, {"p": ["c.ref", "c.number"]})
    assert rows(found, "child_column", "child_rows", "null_refs", "orphan_refs", "orphan_values") == [("number", 5, 1, 3, 2), ("ref", 5, 1, 3, 2)]


def test_long_chains_are_one_component(spark):
    edges = [(i + 1, i) for i in range(1500)] + [(5000, 5001), (7, 7), (9000, 9000), (None, 1)]
    found = dict(rows(connected_components(spark.createDataFrame(edges, "src long, dst long")), "vertex", "component"))
    assert found == {i: 0 for i in range(1501)} | {5000: 5000, 5001: 5000, 9000: 9000}
