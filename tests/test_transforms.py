"""Golden cases of the collection transforms on small invented documents.

Ids, names and numbers below are made up for the tests.
"""

import datetime as dt

from helpers import landing_frame, source_for
from sirocco.operators.common import conform
from sirocco.plans.loader import Loader

NOW = dt.datetime(2024, 7, 1)


def _load(spark, frame, table, blocklist=None, successors=None):
    bl = blocklist if blocklist is not None else spark.createDataFrame(
        [("blocked-1", dt.datetime(2023, 1, 1), None)], "retailer_id string, blocked_at timestamp, reason string")
    su = successors if successors is not None else spark.createDataFrame(
        [("old-b", "new-b", dt.datetime(2023, 1, 1)), ("new-b", "newer-b", dt.datetime(2023, 1, 1))],
        "old_bundle_id string, new_bundle_id string, effective_from timestamp")
    loader = Loader(spark, None, now=NOW, docs_source=source_for(frame), blocklist=bl, successors=su)
    return loader.table(table)


def test_topuplights_rules_and_times(spark):
    docs = [
        {"_id": "t1", "retailer": "r1", "SIM": "s1", "MSISDN": "216", "shopName": "Shop A",
         "createdAt": "1709636384791", "MVNO": "3", "reloadAmount": {"amount": 5, "unit": "TND"},
         "first_seen_date": 1709636400000, "ingestion_date": 1709636401000, "source_system": "sync"},
        {"_id": "", "retailer": 7, "SN": "sn", "reloadAmount": {"amount": "5"}, "createdAt": "bad",
         "first_seen_date": 1700000000000},
        {"_id": "t3", "retailer": "blocked-1", "reloadAmount": {"amount": 1}},
        {"_id": "t4", "retailer": "r2", "SIM": "", "SN": "sn", "MSISDN": "216", "reloadAmount": {"amount": 0},
         "createdAt": 1709636384791},
        "null",
    ]
    rows = {r["id"]: r for r in conform(_load(spark, landing_frame(spark, "payapp_db", "topuplights", docs),
                                               "topuplights"), "topuplights").collect()}
    assert set(rows) == {"t1", "", "t4"}
    t1 = rows["t1"]
    assert t1["is_valid"] and t1["comment"] is None
    assert t1["created_at"] == dt.datetime(2024, 3, 5, 11, 59, 44, 791000)
    assert t1["first_seen_date"] == dt.datetime(2024, 3, 5, 11, 0)
    assert t1["transformation_date"] == NOW and t1["amount"] == 5.0 and t1["shop_name"] == "Shop A"
    bad = rows[""]
    assert bad["comment"] == ("_id must be a string; reloadAmount.amount is missing or not a number; "
                              "retailer must be a string; SIM must be a string or (SN and MSISDN) must be present")
    assert bad["created_at"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    t4 = rows["t4"]
    assert t4["is_valid"] and t4["amount"] == 0.0 and t4["sim_id"] == ""
    # A Number createdAt is not parsed here; first_seen_date is missing, so the processing time is used.
    assert t4["created_at"] == NOW


def test_topupbundles_successor_once_and_default_shop(spark):
    docs = [{"_id": "b1", "retailer": "r1", "bundle": "old-b", "SIM": "s", "createdAt": "1700000000000"},
            {"_id": "b2", "retailer": "r1", "bundle": "new-b", "SIM": "s", "shopName": ""}]
    rows = {r["id"]: r for r in _load(spark, landing_frame(spark, "payapp_db", "topupbundles", docs),
                                       "topupbundles").collect()}
    assert rows["b1"]["bundle_id"] == "new-b"
    assert rows["b2"]["bundle_id"] == "newer-b"
    assert rows["b2"]["shop_name"] == "Unknown"
    assert rows["b2"]["created_at"] == NOW


def test_transactions_staged_time_rule(spark):
    docs = [
        {"_id": "x1", "sender": "a", "recipient": "b", "transactionAmount": {"amount": 10}, "createdAt": "bad",
         "status": "accepted"},
        {"_id": "x2", "sender": "a", "recipient": "b", "transactionAmount": {"amount": 10}, "rejected_At": "",
         "createdAt": "bad"},
        {"_id": "x3", "sender": "a", "recipient": "b", "transactionAmount": {"amount": "10"}},
        {"_id": "x4", "sender": "a", "recipient": "b", "transactionAmount": {"amount": 10},
         "createdAt": "1700000000000"},
    ]
    rows = {r["id"]: r for r in _load(spark, landing_frame(spark, "payapp_db", "transactions", docs),
                                       "transactions").collect()}
    assert rows["x1"]["comment"] == "createdAt is invalid or missing" and rows["x1"]["created_at"] == NOW
    assert rows["x2"]["comment"] == "rejected_At is not null (rejected record)"
    assert "x3" not in rows
    assert rows["x4"]["is_valid"] and rows["x4"]["created_at"] == dt.datetime(2023, 11, 14, 23, 13, 20)


def test_bundles_and_price_history(spark):
    docs = [
        {"_id": "bd1", "name": "B", "bundleId": 1001, "price": {"amount": 5}, "validity": {"number": 7},
         "content": {"data": {"amount": 500}, "voice": {"amount": 2, "unit": "Hours"}, "sms": 0},
         "createdAt": "1690000000000", "price_history": [{"price": 4, "date": "2023-01-01"}]},
        {"_id": "bd2", "name": " ", "bundleId": 0, "price": {"amount": 3}, "validity": {"number": 7},
         "content": {"sms": 10}, "createdAt": "1690000000000"},
    ]
    frame = landing_frame(spark, "payapp_db", "bundles", docs)
    bundles = {r["id"]: r for r in _load(spark, frame, "bundles").collect()}
    assert bundles["bd1"]["is_valid"]
    assert bundles["bd1"]["data_amount_gb"] == 0.5 and bundles["bd1"]["voice_amount_minutes"] == 120
    assert bundles["bd1"]["sms_amount"] is None and bundles["bd1"]["bundleid"] == "1001"
    assert bundles["bd2"]["comment"] == "name is required; bundleId is required"
    assert bundles["bd2"]["data_amount_gb"] is None and bundles["bd2"]["bundleid"] == "0"
    history = sorted((r["bundleid"], r["price"], r["start_date"], r["end_date"])
                     for r in _load(spark, frame, "bundle_price_history").collect())
    cut = dt.datetime(2023, 10, 6)
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    created = dt.datetime(2023, 7, 22, 5, 26, 40)
    assert history == [("bd1", 4.0, created, cut), ("bd1", 5.0, cut, end), ("bd2", 3.0, created, end)]


def test_roles_groups_and_parents(spark):
    frames = [
        landing_frame(spark, "payapp_db", "wholesalers", [{"_id": 5, "user": 6, "superAdmin": "sa"}], "f1"),
        landing_frame(spark, "payapp_db", "sub-wholesalers", [{"_id": "", "user": "u", "wholesaler": "w"}], "f2"),
        landing_frame(spark, "payapp_db", "retailers",
                      [{"_id": "r", "user": "", "subWholesaler": "", "subwholesaler": "x", "subDistributor": "sd"}],
                      "f3"),
    ]
    frame = frames[0].unionByName(frames[1]).unionByName(frames[2])
    rows = {r["role"]: r for r in _load(spark, frame, "roles").collect()}
    assert rows["wholesaler"]["comment"] == "_id must be a string"
    assert rows["wholesaler"]["parent_id"] == "sa" and rows["wholesaler"]["id"] == "5"
    assert rows["sub-wholesaler"]["comment"] == "_id missing or invalid" and rows["sub-wholesaler"]["id"] == ""
    assert rows["retailer"]["is_valid"] and rows["retailer"]["id_user"] is None
    assert rows["retailer"]["parent_id"] == "sd"


def test_sellers_names_and_join_times(spark):
    agents = landing_frame(spark, "pos_db", "agents", [
        {"_id": "a1", "first_name": " Ali ", "last_name": "", "reseller": "rs", "created_at": "bad"},
        {"_id": "a2", "first_name": "B", "last_name": "C", "first_seen_date": 1700000000000},
    ], "fa")
    resellers = landing_frame(spark, "pos_db", "resellers", [{"_id": "rs", "name": "R", "first_seen_date": "x"}], "fr")
    rows = {r["id"]: r for r in _load(spark, agents.unionByName(resellers), "sellers").collect()}
    assert rows["a1"]["name"] == "Ali "
    assert rows["a1"]["comment"] == "last_name is required; Invalid timestamp value: bad"
    assert rows["a2"]["joined_at"] == dt.datetime(2023, 11, 14, 22, 13, 20) and rows["a2"]["is_valid"]
    assert rows["rs"]["comment"] == "Invalid first_seen_date value: x"
    assert rows["rs"]["joined_at"] == dt.datetime(1970, 1, 1)


def test_users_first_message_only(spark):
    docs = [{"_id": "u1", "firstName": "", "lastName": 3, "createdAt": "1"},
            {"_id": "u2", "firstName": "A", "lastName": "B", "createdAt": 1700000000000, "shopName": "S"}]
    rows = {r["id"]: r for r in _load(spark, landing_frame(spark, "payapp_db", "users", docs), "users").collect()}
    assert rows["u1"]["comment"] == "firstName must be a string" and rows["u1"]["name"] is None
    assert rows["u2"]["name"] == "A B" and rows["u2"]["joined_at"] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_shops_created_at_text(spark):
    docs = [{"_id": "s1", "name": "N", "latitude": 0.0, "first_seen_date": 1700000000000.7},
            {"_id": "s2", "name": "", "first_seen_date": "abc"}]
    rows = {r["id"]: r for r in _load(spark, landing_frame(spark, "pos_db", "shops", docs), "shops").collect()}
    assert rows["s1"]["created_at"] == "1700000000000" and rows["s1"]["latitude"] is None
    assert rows["s2"]["created_at"] == "0"
    assert rows["s2"]["comment"] == "name is required; Invalid first_seen_date value: abc"
