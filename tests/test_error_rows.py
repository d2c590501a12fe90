"""Rows selected by their verdict: the rules are computed once for each row, and not again in a filter below the transform."""

import datetime as dt

from helpers import landing_frame, source_for

from sirocco.operators.common import error_records
from sirocco.plans.loader import Loader

# Made up for the test: one valid top-up and two invalid ones.
TOPUPS = [
    {"_id": "t1", "retailer": "r1", "SIM": "s1", "reloadAmount": {"amount": 5}},
    {"_id": "t2", "retailer": "r1", "SIM": "s1"},
    {"_id": "t3", "SIM": "s1", "reloadAmount": {"amount": 5}},
]


def _topuplights(spark):
    frame = landing_frame(spark, "payapp_db", "topuplights", TOPUPS)
    blocked = spark.createDataFrame([], "retailer_id string")
    return Loader(spark, None, now=dt.datetime(2024, 7, 1), docs_source=source_for(frame), blocklist=blocked).topuplights()


def _rules_in_filters(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line and "must be a string" in line]


def test_error_records_compute_rules_once(spark):
    errors = error_records(_topuplights(spark))
    assert not _rules_in_filters(errors)
    assert {(r["record_id"], r["error_message"]) for r in errors.collect()} == {
        ("t2", "reloadAmount.amount is missing or not a number"), ("t3", "retailer must be a string")}
