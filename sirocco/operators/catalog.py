"""Catalog transforms: bundles, bundle price validity intervals and virtual operators.

Bundles and their price history come from one pass over the bundle documents:
``transform_bundles`` returns the bundle rows together with the price inputs,
and ``price_history`` expands them into one or two validity intervals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import and_, coalesce, lit, not_, or_, when
from sirocco.functions.times import local_from_millis, ntz_from_millis, ntz_literal
from sirocco.functions.validation import all_messages
from sirocco.operators.common import PROVENANCE, fld, raw_fld, shape
from sirocco.settings import OPEN_END_MS, PRICE_CUTOVER_MS


def bundles_fatal() -> str:
    """A bundle whose name is present but not a string cannot be processed."""
    name = raw_fld("$.name")
    return and_(J.is_present(name), not_(J.is_string(name)))


def _bundle_created_at(now: _dt.datetime) -> str:
    created = fld("$.createdAt")
    fs_ms = J.long_of(fld("$.first_seen_date"))
    return when(
        J.truthy(created),
        coalesce(local_from_millis(J.long_of(created)), ntz_literal(now)),
        coalesce(when(f"({fs_ms}) != 0", ntz_from_millis(fs_ms)), ntz_literal(now)),
    )


def _bundle_comment() -> str:
    any_amount = or_(
        J.is_number(fld("$.content.data.amount")),
        J.is_number(fld("$.content.voice.amount")),
        J.is_number(fld("$.content.sms")),
    )
    return all_messages([
        (J.blank_after_trim(J.string_or_null(fld("$.name"))), "name is required"),
        (not_(J.truthy(fld("$.bundleId"))), "bundleId is required"),
        (not_(J.is_number(fld("$.price.amount"))), "price.amount missing or invalid"),
        (not_(J.is_number(fld("$.validity.number"))), "validity.number missing or invalid"),
        (and_(not_(J.truthy(fld("$.createdAt"))), not_(J.truthy(fld("$.first_seen_date")))),
         "createdAt/first_seen_date missing"),
        (not_(any_amount), "At least one of content.data.amount, content.voice.amount, content.sms is required"),
    ])


def _amount_or_zero(x: str) -> str:
    """The amount when truthy (null unless a Number), else 0."""
    return f"CASE WHEN NOT {J.truthy(x)} THEN 0.0D WHEN {J.is_number(x)} THEN {J.as_double(x)} END"


def transform_bundles(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Bundle catalog rows; data in GB and voice in minutes for valid bundles only.

    Also carries ``_price_amount`` and ``_first_history_price`` (price inputs as
    VARIANT) and ``_has_history`` for ``price_history``.
    """
    comment = _bundle_comment()
    valid = f"(({comment}) IS NULL)"
    data_amount = _amount_or_zero(fld("$.content.data.amount"))
    data_unit = coalesce(J.truthy_text(fld("$.content.data.unit")), "'Megabytes'")
    voice_amount = _amount_or_zero(fld("$.content.voice.amount"))
    voice_unit = coalesce(J.truthy_text(fld("$.content.voice.unit")), "'Minutes'")
    sms = fld("$.content.sms")
    validity = fld("$.validity.number")
    history = fld("$.price_history")
    has_history = (
        f"coalesce(startswith({J.kind(history)}, 'ARRAY') "
        f"AND size(try_variant_get({history}, '$', 'array<variant>')) > 0, false)"
    )
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "name": J.truthy_text(fld("$.name")),
        "bundleid": J.nonempty_text(fld("$.bundleId")),
        "data_amount_gb": when(valid, when(f"{data_unit} = 'Megabytes'", f"({data_amount}) / 1000.0D", data_amount)),
        "voice_amount_minutes": when(valid, when(f"{voice_unit} = 'Hours'", f"({voice_amount}) * 60", voice_amount)),
        "sms_amount": when(J.truthy(sms), f"try_variant_get({sms}, '$', 'int')"),
        "validity_days": when(J.truthy(validity), f"try_variant_get({validity}, '$', 'int')"),
        "created_at": _bundle_created_at(now),
    }
    extra = {
        "_has_history": has_history,
        "_price_amount": fld("$.price.amount"),
        "_first_history_price": fld("$.price_history[0].price"),
    }
    return shape(docs, "bundles", columns, comment, now, extra=extra)


def price_history(bundles: DataFrame, now: _dt.datetime) -> DataFrame:
    """Price validity intervals from ``transform_bundles`` output.

    With a non-empty history: (first historic price, else current price) from
    creation to the cutover, then (current price) from the cutover to the open
    end. Without: (current price) from creation to the open end. Later history
    entries are ignored; an interval may start after it ends.
    """
    cutover = ntz_from_millis(str(PRICE_CUTOVER_MS))
    open_end = ntz_from_millis(str(OPEN_END_MS))
    current = "_price_amount"
    first = "_first_history_price"
    current_price = when(J.truthy(current), J.number_or_numeric_text(current))
    first_price = when(J.truthy(first), J.number_or_numeric_text(first), J.number_or_numeric_text(current))

    def interval(price: str, start: str, end: str) -> str:
        return f"named_struct('price', CAST({price} AS DOUBLE), 'start_date', {start}, 'end_date', {end})"

    intervals = when(
        "_has_history",
        f"array({interval(first_price, 'created_at', cutover)}, {interval(current_price, cutover, open_end)})",
        f"array({interval(current_price, 'created_at', open_end)})",
    )
    audit = ["first_seen_date", "ingestion_date", "transformation_date", "source_system", "is_valid", "comment"]
    exploded = bundles.selectExpr(*PROVENANCE, "id AS bundleid", *audit, f"inline({intervals})")
    return exploded.select(*PROVENANCE, "bundleid", "price", "start_date", "end_date", *audit)


def transform_mvnos(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Virtual operators keyed by their business id (not the document id)."""
    id_v = fld("$.id")
    id_text = J.text(id_v)
    int_id = or_(
        and_(f"coalesce({J.kind(id_v)} = 'BIGINT', false)", f"try_cast({id_text} AS INT) IS NOT NULL"),
        and_(J.is_string(id_v), f"coalesce({id_text} RLIKE {lit('^[+-]?[0-9]+$')}, false)",
             f"try_cast({id_text} AS INT) IS NOT NULL"),
    )
    name_ok = and_(J.is_string(fld("$.name")), not_(J.blank_after_trim(J.text(fld("$.name")))))
    columns = {"id": id_text, "name": J.truthy_text(fld("$.name"))}
    comment = when(not_(and_(int_id, name_ok)), "'Invalid id or name'")
    return shape(docs, "mvnos", columns, comment, now)
