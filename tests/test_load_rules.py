"""Each rule of the loads on invented documents: a good one, and copies that each break one rule.

Ids, names and numbers below are made up for the tests.
"""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from helpers import landing_frame, source_for
from sirocco.operators.common import conform
from sirocco.plans.loader import Loader

NOW = dt.datetime(2024, 7, 1)
MS = 1700000000000
UTC = dt.datetime(2023, 11, 14, 22, 13, 20)
TUNIS = UTC + dt.timedelta(hours=1)


def load(spark, table, *files):
    """Rows of a load over (database, collection, documents), each a landed file, in file and document order."""
    frames = [landing_frame(spark, db, coll, docs, f"{i}") for i, (db, coll, docs) in enumerate(files)]
    loader = Loader(spark, None, now=NOW, docs_source=source_for(reduce(DataFrame.unionByName, frames)))
    return loader.table(table).orderBy("filepath", "record_index").collect()


def broken(good, changes):
    """The good document, then one copy for each change; a field changed to ``...`` is left out."""
    return [good] + [{k: v for k, v in (good | change).items() if v is not ...} for change, _ in changes]


PAYMENT = {"_id": "p", "commercial": "c", "franchise": "f", "transaction": "t", "amount": 0, "createdAt": str(MS)}
SIM = {"_id": "s", "ICCID": "i", "SN": "n", "MSISDN": "m", "IMSI": "x", "activation_date": str(MS), "mvno": 3}
ACTIVATION = {"_id": "a", "SIM": "s", "agent": "g", "customer": "c", "completed": True, "creation_date": str(MS)}
PORT = {"_id": "n", "SIM": "s", "customer": "c", "code_rio": "r", "createdAt": str(MS)}
CUSTOMER = {"_id": "c", "cin": "1", "creation_date": str(MS)}
MVNO = {"_id": "m", "id": 7, "name": "N"}


@pytest.mark.parametrize("table, database, collection, good, changes", [
    ("paiement", "payapp_db", "paiements", PAYMENT, [
        ({"_id": ""}, "_id missing"),
        ({"commercial": None}, "commercial missing"),
        ({"franchise": ...}, "franchise missing"),
        ({"transaction": ""}, "transaction missing"),
        ({"amount": None}, "amount missing"),
        ({"createdAt": "soon"}, "Missing or invalid createdAt/first_seen_date"),
        ({"createdAt": "soon", "first_seen_date": MS}, None),
        ({"amount": "2.5"}, None),
    ]),
    ("sims", "payapp_db", "sims", SIM, [
        ({"_id": ""}, "_id missing or invalid"),
        ({"ICCID": None}, "ICCID missing or invalid"),
        ({"SN": ...}, "SN missing or invalid"),
        ({"MSISDN": ""}, "MSISDN missing or invalid"),
        ({"IMSI": ""}, "IMSI missing or invalid"),
        ({"activation_date": "soon", "first_seen_date": MS}, "activation_date and first_seen_date missing or invalid"),
        ({"activation_date": MS}, None),
    ]),
    ("activation", "pos_db", "activations", ACTIVATION, [
        ({"completed": False}, "Not completed"),
        ({"_id": ""}, "_id is required"),
        ({"SIM": ...}, "SIM is required"),
        ({"agent": 0}, "agent is required"),
        ({"customer": None}, "customer is required"),
        ({"creation_date": ...}, "Missing creation_date or first_seen_date; Invalid createdAtMillis"),
        ({"creation_date": ..., "first_seen_date": "soon"}, "Invalid createdAtMillis"),
        ({"creation_date": ..., "first_seen_date": MS}, None),
    ]),
    ("portability", "pos_db", "portabilities", PORT, [
        ({"_id": ""}, "_id missing"),
        ({"SIM": ...}, "SIM missing"),
        ({"customer": ""}, "customer missing"),
        ({"code_rio": None}, "code_rio missing"),
        ({"createdAt": ..., "creation_date": str(MS)}, "Missing or invalid createdAt/first_seen_date"),
        ({"createdAt": ..., "first_seen_date": MS}, None),
    ]),
    ("customers", "pos_db", "customers", CUSTOMER, [
        ({"_id": ""}, "Missing required fields (_id, cin)"),
        ({"cin": None}, "Missing required fields (_id, cin)"),
        ({"creation_date": ...}, None),
    ]),
    ("mvnos", "payapp_db", "mvnos", MVNO, [
        ({"id": 7.5}, "Invalid id or name"),
        ({"id": "7x"}, "Invalid id or name"),
        ({"id": 3_000_000_000}, "Invalid id or name"),
        ({"name": "  "}, "Invalid id or name"),
        ({"name": 4}, "Invalid id or name"),
        ({"id": "-7"}, None),
    ]),
])
def test_one_message_for_each_broken_rule(spark, table, database, collection, good, changes):
    rows = load(spark, table, (database, collection, broken(good, changes)))
    assert [r["comment"] for r in rows] == [None] + [message for _, message in changes]
    assert [r["is_valid"] for r in rows] == [r["comment"] is None for r in rows]


def test_times_in_local_or_universal_time(spark):
    """Event times as texts are shown in local time; the first-seen time that replaces a missing one is not."""
    seen = {"first_seen_date": MS}
    for table, database, collection, good, field, column in [
        ("paiement", "payapp_db", "paiements", PAYMENT, "createdAt", "created_at"),
        ("activation", "pos_db", "activations", ACTIVATION, "creation_date", "created_at"),
        ("portability", "pos_db", "portabilities", PORT, "createdAt", "created_at"),
        ("customers", "pos_db", "customers", CUSTOMER, "creation_date", "creation_date"),
    ]:
        rows = load(spark, table, (database, collection, broken(good, [({field: ...} | seen, None)])))
        assert [r[column] for r in rows] == [TUNIS, UTC], table


def test_customer_dates_and_numbers(spark):
    docs = [CUSTOMER | {"DOB": "1990-02-03", "issue_date": str(MS), "arta_id": "12", "mvno_id": 0, "city": 5},
            CUSTOMER | {"DOB": "03/02/1990", "issue_date": "2020-13-01"}]
    first, second = load(spark, "customers", ("pos_db", "customers", docs))
    assert (first["dob"], first["issue_date"]) == (dt.datetime(1990, 2, 3), UTC)
    assert (first["arta_id"], first["mvno_id"], first["city"]) == (12.0, None, "5")
    assert (second["dob"], second["issue_date"]) == (None, None)


def test_sims_of_both_apps_share_a_table(spark):
    rows = load(spark, "sims", ("payapp_db", "sims", [SIM]), ("pos_db", "sims", [SIM | {"_id": "s2", "customer": "c"}]))
    assert [(r["database_name"], r["id"], r["mvno_id"], r["customer_id"], r["activation_date"]) for r in rows] == [
        ("payapp_db", "s", "3", None, TUNIS), ("pos_db", "s2", "3", None, TUNIS)]


def test_activations_without_a_shop(spark):
    rows = load(spark, "activation", ("pos_db", "activations", [ACTIVATION, ACTIVATION | {"shopName": "S"}]))
    assert [r["shop_name"] for r in rows] == ["Unknown", "S"]


def test_roles_of_each_collection(spark):
    """Admins, wholesalers and retailers may have empty ids, the others not; only wholesalers stop at the first fault."""
    odd = [{"_id": "", "user": ""}, {"_id": 1, "user": 2}]
    typed = [None, "_id must be a string; user must be a string"]
    strict = ["_id missing or invalid; user missing or invalid"] * 2
    wanted = {"admins": typed, "superadmins": strict, "sub-distributors": strict, "retailers": typed,
              "wholesalers": [None, "_id must be a string"]}
    rows = load(spark, "roles", *(("payapp_db", name, odd) for name in wanted))
    got = {name: [r["comment"] for r in rows if r["collection_name"] == name] for name in wanted}
    assert got == wanted
    errors = Loader.error_rows("roles", Loader(spark, None, now=NOW, docs_source=source_for(
        landing_frame(spark, "payapp_db", "sub-distributors", odd).unionByName(landing_frame(spark, "payapp_db", "superadmins", odd)))).table("roles"))
    assert sorted((r["collection_name"], r["record_index"]) for r in errors.collect()) == [
        ("sub-distributors", 0), ("sub-distributors", 1), ("superadmins", None), ("superadmins", None)]
