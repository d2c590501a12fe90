"""Parameters shared by the jobs.

Everything here is a default that callers may override; nothing is read from
the environment.
"""

from __future__ import annotations

import datetime as _dt

# Local time zone of the operator: source event times are shown as its wall clock.
LOCAL_ZONE = "Africa/Tunis"

# Default processing instant ("now") used when a job is not given one, as a UTC
# wall-clock value. A fixed default keeps reruns and tests repeatable.
DEFAULT_NOW = _dt.datetime(2024, 7, 1, 0, 0, 0)

# Price history cutover: 2023-10-06 00:00 UTC, as epoch milliseconds.
PRICE_CUTOVER_MS = 1696550400000

# Open end of a price validity interval: 9999-12-31 23:59:59 UTC, epoch ms.
OPEN_END_MS = 253402300799000

# Number of hash buckets of the customers and sims tables.
TABLE_BUCKETS = 16

# Greatest number of parent steps followed when walking the seller hierarchy.
MAX_HIERARCHY_DEPTH = 100

# Names of the five landed document tables.
DOC_TABLES = ("catalog_docs", "party_docs", "sim_docs", "topup_docs", "payment_docs")

PAYAPP_DB = "payapp_db"
POS_DB = "pos_db"

UNKNOWN_DATABASE = "unknown_database"
UNKNOWN_COLLECTION = "unknown_collection"
