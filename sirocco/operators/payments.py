"""Payment transforms: hierarchy credit transfers (transactions) and payments (paiement)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from sirocco.functions import json_fields as J
from sirocco.functions.json_fields import and_, coalesce, is_null, not_, or_, when
from sirocco.functions.times import EPOCH_NTZ, local_from_millis, ntz_from_millis, ntz_literal
from sirocco.functions.validation import all_messages
from sirocco.operators.common import fld, raw_fld, shape


def transactions_fatal() -> str:
    """A transfer whose amount is present but not a Number cannot be processed."""
    amount = raw_fld("$.transactionAmount.amount")
    return and_(J.is_present(amount), not_(J.is_number(amount)))


def paiements_fatal() -> str:
    """A payment whose amount is a string that is not a number cannot be processed."""
    amount = raw_fld("$.amount")
    return and_(J.is_string(amount), f"try_cast({J.text(amount)} AS DOUBLE) IS NULL")


def transform_transactions(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Credit transfers; the event-time rule applies only when the other rules pass.

    Invalid rows, and an event time equal to the epoch, carry ``now``.
    """
    amount_v = fld("$.transactionAmount.amount")
    created = fld("$.createdAt")
    fs = fld("$.first_seen_date")
    head = all_messages([
        (not_(J.is_string(fld("$._id"))), "_id must be a string"),
        (J.is_present(fld("$.rejected_At")), "rejected_At is not null (rejected record)"),
        (not_(J.is_string(fld("$.sender"))), "sender must be a string"),
        (not_(J.is_string(fld("$.recipient"))), "recipient must be a string"),
        (not_(J.is_number(amount_v)), "transactionAmount.amount must be a number"),
    ])
    event = coalesce(
        when(or_(J.is_string(created), J.is_number(created)), local_from_millis(J.long_of(created))),
        when(J.is_number(fs), ntz_from_millis(J.long_of(fs))),
    )
    comment = coalesce(head, when(is_null(event), "'createdAt is invalid or missing'"))
    stored = when(and_(is_null(comment), f"{event} != {EPOCH_NTZ}"), event, ntz_literal(now))
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "sender_id": J.truthy_text(fld("$.sender")),
        "recipient_id": J.truthy_text(fld("$.recipient")),
        "transaction_amount": when(J.is_number(amount_v), J.as_double(amount_v)),
        "status": J.truthy_text(fld("$.status")),
        "created_at": stored,
    }
    return shape(docs, "transactions", columns, comment, now)


def transform_paiements(docs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Payments; the amount keeps 0 and accepts numeric strings."""
    created_at = coalesce(
        local_from_millis(J.long_of(fld("$.createdAt"))),
        ntz_from_millis(J.long_of(fld("$.first_seen_date"))),
    )
    amount = J.number_or_numeric_text(fld("$.amount"))
    columns = {
        "id": J.truthy_text(fld("$._id")),
        "commercial_id": J.truthy_text(fld("$.commercial")),
        "franchise_id": J.truthy_text(fld("$.franchise")),
        "transaction_id": J.truthy_text(fld("$.transaction")),
        "amount": amount,
        "created_at": created_at,
    }
    comment = all_messages([
        (is_null(created_at), "Missing or invalid createdAt/first_seen_date"),
        (not_(J.truthy(fld("$._id"))), "_id missing"),
        (not_(J.truthy(fld("$.commercial"))), "commercial missing"),
        (not_(J.truthy(fld("$.franchise"))), "franchise missing"),
        (not_(J.truthy(fld("$.transaction"))), "transaction missing"),
        (is_null(amount), "amount missing"),
    ])
    return shape(docs, "paiement", columns, comment, now)
