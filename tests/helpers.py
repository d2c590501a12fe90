"""Builders of small landing frames for tests."""

import datetime as dt
import json

LANDING_DDL = (
    "filepath string, database_name string, collection_name string, record_index int, "
    "landed_at timestamp_ntz, doc string"
)


def landing_frame(spark, db, coll, docs, filepath=None, landed_at=dt.datetime(2024, 1, 2, 3, 4, 5)):
    """Rows of one landed file holding ``docs`` (dicts are serialised; strings kept as given)."""
    path = filepath or f"landing/{db}/{coll}/test.json"
    rows = [
        (path, db, coll, i, landed_at, d if isinstance(d, str) else json.dumps(d, ensure_ascii=False))
        for i, d in enumerate(docs)
    ]
    return spark.createDataFrame(rows, LANDING_DDL)


def source_for(frame):
    """A Loader ``docs_source`` that serves one landing frame for any collection set."""
    return lambda pairs: frame
