"""Party transforms: customers, shops, payment-app users, the payment-app role
hierarchy (six collections into ``roles``) and point-of-sale sellers (agents and
resellers into ``sellers``).

Collections that share a table are transformed in one pass: the per-collection
rules are CASE expressions on ``collection_name``, so the landing table is
scanned once rather than once per collection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import and_, coalesce, is_null, lit, not_, when
from sirocco.functions.times import local_from_millis, ntz_from_millis, zero_to_null
from sirocco.functions.validation import all_messages, expr_message, first_message
from sirocco.operators.common import fld, shape

# Payment-app hierarchy collections and the role each one stands for.
ROLE_OF_COLLECTION = {
    "admins": "admin",
    "superadmins": "superadmin",
    "wholesalers": "wholesaler",
    "sub-wholesalers": "sub-wholesaler",
    "sub-distributors": "sub-distributor",
    "retailers": "retailer",
}
# Collections whose ids are checked for type only ("" passes, stored as null).
TYPE_CHECKED = ("admins", "wholesalers", "retailers")


def _millis_text_or_date(x: str) -> str:
    """Epoch-ms text as a UTC timestamp, else a yyyy-mm-dd date at midnight."""
    t = J.text(x)
    return coalesce(
        ntz_from_millis(J.parse_long_text(t)),
        f"CAST(try_to_date({t}, 'yyyy-MM-dd') AS TIMESTAMP_NTZ)",
    )


def _truthy_double(x: str) -> str:
    return when(J.truthy(x), J.number_or_numeric_text(x))


def transform_customers(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Point-of-sale customer identities."""
    cd = fld("$.creation_date")
    cd_ms = J.long_of(cd)
    creation = zero_to_null(when(
        and_(J.is_present(cd), f"({cd_ms}) IS NOT NULL"),
        local_from_millis(cd_ms),
        ntz_from_millis(J.long_of(fld("$.first_seen_date"))),
    ))
    plain = ["address", "cin", "cin_recto_path", "cin_verso_path", "city", "email", "first_name", "gender",
             "job", "last_name", "passport", "passport_path", "postal_code", "region"]
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "dob": _millis_text_or_date(fld("$.DOB")),
        "pob": J.truthy_text(fld("$.POB")),
        "arta_id": _truthy_double(fld("$.arta_id")),
        "creation_date": creation,
        "issue_date": _millis_text_or_date(fld("$.issue_date")),
        "mvno_id": _truthy_double(fld("$.mvno_id")),
    }
    for name in plain:
        columns[name] = J.truthy_text(fld(f"$.{name}"))
    comment = when(
        f"({not_(J.truthy(fld('$._id')))} OR {not_(J.truthy(fld('$.cin')))})",
        "'Missing required fields (_id, cin)'",
    )
    return shape(docs, "customers", columns, comment, now)


def _number_or_long_text(x: str) -> str:
    """A Number truncated, or a text parsed wholly as a long."""
    return f"CASE WHEN {J.is_number(x)} THEN {J.truncated_long(x)} ELSE {J.long_of(x)} END"


def _first_seen_rules(fs: str, ms: str) -> list:
    return [
        (not_(J.is_present(fs)), "first_seen_date is required"),
        (and_(J.is_present(fs), is_null(ms)),
         expr_message(f"concat('Invalid first_seen_date value: ', {J.text(fs)})")),
    ]


def transform_shops(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Point-of-sale shops; ``created_at`` is the first-seen time as epoch-ms text."""
    fs = fld("$.first_seen_date")
    fs_ms = when(J.is_present(fs), _number_or_long_text(fs))
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "created_at": coalesce(f"CAST({fs_ms} AS STRING)", "'0'"),
    }
    for name in ["name", "owner", "reseller_id", "latitude", "longitude", "adresse", "phone", "gouvernorat", "status"]:
        columns[name] = J.truthy_text(fld(f"$.{name}"))
    comment = all_messages([
        (not_(J.truthy(fld("$._id"))), "_id is required"),
        (not_(J.truthy(fld("$.name"))), "name is required"),
        *_first_seen_rules(fs, fs_ms),
    ])
    return shape(docs, "shops", columns, comment, now)


def transform_users(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Payment-app users: full name, shop and join time; first failing rule only."""
    first_ok = J.non_empty_string(fld("$.firstName"))
    last_ok = J.non_empty_string(fld("$.lastName"))
    created = fld("$.createdAt")
    fs = fld("$.first_seen_date")
    joined = (
        f"CASE WHEN {J.is_number(created)} THEN {ntz_from_millis(J.truncated_long(created))} "
        f"WHEN {J.is_number(fs)} THEN {ntz_from_millis(J.truncated_long(fs))} END"
    )
    columns = {
        "id": J.string_or_null(fld("$._id")),
        "name": when(and_(first_ok, last_ok),
                     f"concat({J.text(fld('$.firstName'))}, ' ', {J.text(fld('$.lastName'))})"),
        "shop_name": J.truthy_text(fld("$.shopName")),
        "joined_at": joined,
    }
    comment = first_message([
        (not_(J.non_empty_string(fld("$._id"))), "_id must be a string"),
        (not_(first_ok), "firstName must be a string"),
        (not_(last_ok), "lastName must be a string"),
        (is_null(joined), "Missing createdAt or first_seen_date"),
    ])
    return shape(docs, "users", columns, comment, now)


def transform_roles(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """The six payment-app hierarchy collections as one ``roles`` table, one pass."""
    coll = "collection_name"
    type_checked = f"{coll} IN ({', '.join(lit(c) for c in TYPE_CHECKED)})"
    role = "CASE " + " ".join(f"WHEN {coll} = {lit(c)} THEN {lit(r)}" for c, r in ROLE_OF_COLLECTION.items()) + " END"
    id_v, user_v = fld("$._id"), fld("$.user")
    parent = (
        f"CASE WHEN {coll} = 'wholesalers' THEN {J.truthy_text(fld('$.superAdmin'))} "
        f"WHEN {coll} = 'sub-wholesalers' THEN {J.truthy_text(fld('$.wholesaler'))} "
        f"WHEN {coll} = 'sub-distributors' THEN {J.truthy_text(fld('$.subWholesaler'))} "
        f"WHEN {coll} = 'retailers' THEN "
        + coalesce(J.truthy_text(fld("$.subWholesaler")), J.truthy_text(fld("$.subDistributor")),
                   J.truthy_text(fld("$.wholesaler")))
        + " END"
    )
    typed_rules = [(not_(J.is_string(id_v)), "_id must be a string"), (not_(J.is_string(user_v)), "user must be a string")]
    strict_rules = [
        (not_(J.non_empty_string(id_v)), "_id missing or invalid"),
        (not_(J.non_empty_string(user_v)), "user missing or invalid"),
    ]
    comment = (
        f"CASE WHEN {coll} = 'wholesalers' THEN {first_message(typed_rules)} "
        f"WHEN {type_checked} THEN {all_messages(typed_rules)} "
        f"ELSE {all_messages(strict_rules)} END"
    )
    columns = {
        "id": when(type_checked, J.truthy_text(id_v), J.string_or_null(id_v)),
        "id_user": when(type_checked, J.truthy_text(user_v), J.string_or_null(user_v)),
        "role": role,
        "parent_id": parent,
    }
    return shape(docs, "roles", columns, comment, now)


def transform_sellers(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Point-of-sale agents and resellers as one ``sellers`` table, one pass."""
    is_agent = "(collection_name = 'agents')"
    fs = fld("$.first_seen_date")
    created = fld("$.created_at")
    # Agents: join time from first_seen_date when truthy, else created_at; unshifted.
    use_fs = J.truthy(fs)
    agent_present = when(use_fs, "true", J.is_present(created))
    agent_ms = when(use_fs, _number_or_long_text(fs), when(J.is_present(created), _number_or_long_text(created)))
    agent_raw_text = when(use_fs, J.text(fs), J.text(created))
    first = J.trim_control(J.text(fld("$.first_name")))
    last = J.trim_control(J.text(fld("$.last_name")))
    agent_name = f"concat(coalesce({first}, ''), ' ', coalesce({last}, ''))"
    agent_rules = [
        (is_null(J.nonempty_text(fld("$._id"))), "_id is required"),
        (f"coalesce({first} = '', true)", "first_name is required"),
        (f"coalesce({last} = '', true)", "last_name is required"),
        (and_(agent_present, is_null(agent_ms)),
         expr_message(f"concat('Invalid timestamp value: ', {agent_raw_text})")),
        (not_(agent_present), "Either created_at or first_seen_date must be present"),
    ]
    # Resellers: join time from first_seen_date, else the epoch.
    reseller_ms = when(J.is_present(fs), _number_or_long_text(fs))
    reseller_rules = [
        (is_null(J.nonempty_text(fld("$._id"))), "_id is required"),
        (is_null(J.nonempty_text(fld("$.name"))), "name is required"),
        *_first_seen_rules(fs, reseller_ms),
    ]
    columns = {
        "id": J.nonempty_text(fld("$._id")),
        "name": when(is_agent, agent_name, J.nonempty_text(fld("$.name"))),
        "role": when(is_agent, "'agent'", "'reseller'"),
        "parent_id": when(is_agent, J.nonempty_text(fld("$.reseller"))),
        "shop_name": "CAST(NULL AS STRING)",
        "joined_at": when(is_agent, ntz_from_millis(agent_ms), ntz_from_millis(coalesce(reseller_ms, "0"))),
    }
    comment = when(is_agent, all_messages(agent_rules), all_messages(reseller_rules))
    return shape(docs, "sellers", columns, comment, now)
