"""SIM-side transforms: SIM cards (both apps), activations and number portabilities."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import and_, coalesce, is_null, not_, when
from sirocco.functions.times import local_from_millis, ntz_from_millis, zero_to_null
from sirocco.functions.validation import all_messages
from sirocco.operators.common import fld, shape


def transform_sims(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """SIM cards of either app. The customer link is never taken from the source."""
    act = fld("$.activation_date")
    activation = zero_to_null(
        f"CASE WHEN {J.is_string(act)} THEN {local_from_millis(J.long_of(act))} "
        f"WHEN {J.is_number(act)} THEN {local_from_millis(J.truncated_long(act))} END"
    )
    columns = {
        "id": J.nonempty_text(fld("$._id")),
        "iccid": J.nonempty_text(fld("$.ICCID")),
        "sn": J.nonempty_text(fld("$.SN")),
        "msisdn": J.nonempty_text(fld("$.MSISDN")),
        "imsi": J.nonempty_text(fld("$.IMSI")),
        "mvno_id": J.nonempty_text(fld("$.mvno")),
        "activation_date": activation,
        "customer_id": "CAST(NULL AS STRING)",
    }
    comment = all_messages([
        (is_null(columns["id"]), "_id missing or invalid"),
        (is_null(columns["iccid"]), "ICCID missing or invalid"),
        (is_null(columns["sn"]), "SN missing or invalid"),
        (is_null(columns["msisdn"]), "MSISDN missing or invalid"),
        (is_null(columns["imsi"]), "IMSI missing or invalid"),
        (is_null(activation), "activation_date and first_seen_date missing or invalid"),
    ])
    return shape(docs, "sims", columns, comment, now)


def transform_activations(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """SIM activations at point-of-sale shops."""
    cd = fld("$.creation_date")
    fs = fld("$.first_seen_date")
    cd_ms = J.long_of(cd)
    use_cd = and_(J.is_present(cd), f"({cd_ms}) IS NOT NULL")
    created_at = (
        f"CASE WHEN {use_cd} THEN {local_from_millis(cd_ms)} "
        f"WHEN {J.is_present(fs)} THEN {ntz_from_millis(J.long_of(fs))} END"
    )
    missing_time = and_(not_(use_cd), not_(J.is_present(fs)))
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "sim_id": J.truthy_text(fld("$.SIM")),
        "agent_id": J.truthy_text(fld("$.agent")),
        "customer_id": J.truthy_text(fld("$.customer")),
        "mvno_id": J.text(fld("$.mvno_id")),
        "created_at": created_at,
        "shop_name": coalesce(J.truthy_text(fld("$.shopName")), "'Unknown'"),
    }
    comment = all_messages([
        (not_(J.truthy(fld("$.completed"))), "Not completed"),
        (missing_time, "Missing creation_date or first_seen_date"),
        (not_(J.truthy(fld("$._id"))), "_id is required"),
        (not_(J.truthy(fld("$.SIM"))), "SIM is required"),
        (not_(J.truthy(fld("$.agent"))), "agent is required"),
        (not_(J.truthy(fld("$.customer"))), "customer is required"),
        (is_null(created_at), "Invalid createdAtMillis"),
    ])
    return shape(docs, "activation", columns, comment, now)


def transform_portabilities(docs: DataFrame, now: _dt.datetime, created_field: str = "createdAt") -> DataFrame:
    """Number port-ins. The event time is read from ``created_field`` (the source
    scripts read ``createdAt`` although the documents carry ``creation_date``)."""
    created_at = zero_to_null(coalesce(
        local_from_millis(J.long_of(fld(f"$.{created_field}"))),
        ntz_from_millis(J.long_of(fld("$.first_seen_date"))),
    ))
    columns = {
        "id": J.nonempty_text(fld("$._id")),
        "sim_id": J.nonempty_text(fld("$.SIM")),
        "created_at": created_at,
        "agent_id": J.truthy_text(fld("$.agent")),
        "old_number": J.truthy_text(fld("$.old_number")),
        "code_rio": J.truthy_text(fld("$.code_rio")),
        "current_operator": J.truthy_text(fld("$.current_operator")),
        "customer_id": J.nonempty_text(fld("$.customer")),
        "mvno_id": J.nonempty_text(fld("$.mvno_id")),
    }
    comment = all_messages([
        (is_null(created_at), "Missing or invalid createdAt/first_seen_date"),
        (is_null(columns["id"]), "_id missing"),
        (is_null(columns["sim_id"]), "SIM missing"),
        (is_null(columns["customer_id"]), "customer missing"),
        (is_null(columns["code_rio"]), "code_rio missing"),
    ])
    return shape(docs, "portability", columns, comment, now)
