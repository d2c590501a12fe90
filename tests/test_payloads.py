"""File acceptance: whole files are accepted or rejected, with the reason."""

import datetime as dt

from helpers import LANDING_DDL
from sirocco.sources.payloads import accepted_docs, explode_json_batches, file_verdicts

T = dt.datetime(2024, 1, 1)


def test_file_verdicts(spark):
    rows = [
        ("ok", "db", "c", 0, T, '{"_id": "a"}'), ("ok", "db", "c", 1, T, "null"),
        ("ok", "db", "c", 0, T, '{"_id": "a"}'), ("ok", "db", "c", 1, T, "null"),  # delivered twice
        ("trunc", "db", "c", 0, T, '{"_id": "a"}'), ("trunc", "db", "c", 1, T, '{"_id": "b'),
        ("obj", None, "c", None, T, '{"ok": 1}'),
        ("whole", "db", "c", None, T, '[{"_id": "w0"}, 5]'),
    ]
    df = spark.createDataFrame(rows, LANDING_DDL)
    got = {r["filepath"]: (r["accepted"], r["reason"], r["elements"]) for r in file_verdicts(df).collect()}
    assert got == {
        "ok": (True, None, 2),
        "trunc": (False, "Invalid JSON format", None),
        "obj": (False, "Expected a list of JSON objects", None),
        "whole": (True, None, 2),
    }
    acc = sorted((r["filepath"], r["record_index"]) for r in accepted_docs(df).collect())
    assert acc == [("ok", 0), ("ok", 0), ("ok", 1), ("ok", 1), ("whole", 0), ("whole", 1)]


def test_explode_json_batches_round_trip(spark):
    batches = spark.createDataFrame(
        [("f1", None, "c", '[{"_id": "é1"}, {"_id": 3}, null]'), ("f2", "db", "", "{not json"),
         ("f3", "db", "c", '{"a": 1}')],
        "filepath string, database_name string, collection_name string, payload string")
    rows = sorted(tuple(r) for r in explode_json_batches(batches).collect())
    assert rows == [("f1", "unknown_database", "c", 0, "é1"), ("f1", "unknown_database", "c", 1, None),
                    ("f1", "unknown_database", "c", 2, None)]
