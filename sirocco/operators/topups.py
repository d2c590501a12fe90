"""Top-up transforms: airtime top-ups (topuplights) and bundle top-ups (topupbundles).

Top-ups of blocklisted retailers are dropped before validation: they reach
neither the table nor the error channel. Bundle top-ups have retired bundle
ids replaced by their successor, once (never chained).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import and_, coalesce, not_, or_, when
from sirocco.functions.times import local_from_millis, ntz_from_millis, ntz_literal
from sirocco.functions.validation import all_messages
from sirocco.operators.common import fld, raw_fld, shape

SIM_RULE = "SIM must be a string or (SN and MSISDN) must be present"


def retailer_text() -> F.Column:
    """Text of the document's retailer reference (any JSON type)."""
    return F.expr(J.text(raw_fld("$.retailer")))


def drop_blocked(docs: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Remove documents whose retailer text is a blocklisted retailer id.

    A document without a retailer is kept. The blocklist side is small; the
    planner broadcasts it when its size allows and uses a skew-aware shuffle
    join otherwise.
    """
    if blocklist is None:
        return docs
    keyed = docs.withColumn("_retailer_text", retailer_text())
    blocked = blocklist.select(F.col("retailer_id").alias("_retailer_text")).filter(
        F.col("_retailer_text").isNotNull()
    )
    return keyed.join(blocked, "_retailer_text", "left_anti").drop("_retailer_text")


def blocked_only(docs: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Documents whose retailer text is blocklisted, with ``retailer_id``."""
    keyed = docs.withColumn("retailer_id", retailer_text())
    return keyed.join(blocklist.select("retailer_id").distinct(), "retailer_id", "left_semi")


def remap_successors(df: DataFrame, column: str, successors: DataFrame | None) -> DataFrame:
    """Replace a retired id by its successor (one step, whatever the effective date)."""
    if successors is None:
        return df
    table = successors.select(
        F.col("old_bundle_id").alias("_old_id"), F.col("new_bundle_id").alias("_new_id")
    )
    joined = df.join(table, df[column] == table["_old_id"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_new_id"), F.col(column))).drop("_old_id", "_new_id")


def _sim_rule() -> str:
    return and_(
        not_(J.non_empty_string(fld("$.SIM"))),
        or_(not_(J.truthy(fld("$.SN"))), not_(J.truthy(fld("$.MSISDN")))),
    )


def transform_topuplights(docs: DataFrame, now: _dt.datetime, blocklist: DataFrame | None = None) -> DataFrame:
    """Airtime top-ups to the topuplights table (flag-and-keep)."""
    docs = drop_blocked(docs, blocklist)
    created = fld("$.createdAt")
    fs = fld("$.first_seen_date")
    amount_v = fld("$.reloadAmount.amount")
    amount = when(J.is_number(amount_v), J.as_double(amount_v))
    created_at = coalesce(
        when(J.is_string(created), local_from_millis(J.long_of(created))),
        when(J.is_number(fs), ntz_from_millis(J.truncated_long(fs))),
        ntz_literal(now),
    )
    columns = {
        "id": J.string_or_null(fld("$._id")),
        "retailer_id": J.string_or_null(fld("$.retailer")),
        "sim_id": J.string_or_null(fld("$.SIM")),
        "msisdn": J.truthy_text(fld("$.MSISDN")),
        "sn": J.truthy_text(fld("$.SN")),
        "shop_name": J.truthy_text(fld("$.shopName")),
        "mvno_id": J.truthy_text(fld("$.MVNO")),
        "created_at": created_at,
        "amount": amount,
    }
    comment = all_messages([
        (not_(J.non_empty_string(fld("$._id"))), "_id must be a string"),
        (J.is_null(amount), "reloadAmount.amount is missing or not a number"),
        (not_(J.non_empty_string(fld("$.retailer"))), "retailer must be a string"),
        (_sim_rule(), SIM_RULE),
    ])
    return shape(docs, "topuplights", columns, comment, now)


def transform_topupbundles(docs: DataFrame, now: _dt.datetime, blocklist: DataFrame | None = None,
                           successors: DataFrame | None = None) -> DataFrame:
    """Bundle top-ups to the topupbundles table, retired bundle ids replaced."""
    docs = drop_blocked(docs, blocklist)
    created = fld("$.createdAt")
    created_at = coalesce(
        when(J.is_present(created), local_from_millis(J.long_of(created)),
             ntz_from_millis(J.long_of(fld("$.first_seen_date")))),
        ntz_literal(now),
    )
    columns = {
        "id": J.string_or_null(fld("$._id")),
        "retailer_id": J.string_or_null(fld("$.retailer")),
        "sim_id": J.string_or_null(fld("$.SIM")),
        "msisdn": J.truthy_text(fld("$.MSISDN")),
        "sn": J.truthy_text(fld("$.SN")),
        "bundle_id": J.string_or_null(fld("$.bundle")),
        "shop_name": coalesce(J.truthy_text(fld("$.shopName")), "'Unknown'"),
        "mvno_id": J.truthy_text(fld("$.MVNO")),
        "created_at": created_at,
    }
    comment = all_messages([
        (not_(J.non_empty_string(fld("$._id"))), "_id must be a string"),
        (not_(J.non_empty_string(fld("$.retailer"))), "retailer must be a string"),
        (not_(J.non_empty_string(fld("$.bundle"))), "bundle must be a string"),
        (_sim_rule(), SIM_RULE),
    ])
    shaped = shape(docs, "topupbundles", columns, comment, now)
    return remap_successors(shaped, "bundle_id", successors)
