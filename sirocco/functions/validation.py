"""Rule-based validation that flags rows and keeps them (Spark SQL expression text).

A rule is a pair ``(failed, message)``: ``failed`` is a boolean expression that
must never be SQL null, ``message`` the text reported when it holds (a plain
string, or an expression wrapped by ``expr_message``). Invalid rows are not
dropped: they carry ``is_valid = false`` and a ``comment`` with their messages,
and are also reported on the error channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from sirocco.functions.json_fields import lit


class expr_message(str):
    """A message computed by an expression (e.g. one that embeds a raw value)."""


Rule = tuple[str, str]


def _message(msg: str) -> str:
    return str(msg) if isinstance(msg, expr_message) else lit(msg)


def all_messages(rules: Sequence[Rule]) -> str:
    """Every failed message, in rule order, joined by ``"; "``; null when none failed."""
    parts = ", ".join(f"CASE WHEN {cond} THEN {_message(msg)} END" for cond, msg in rules)
    return f"nullif(concat_ws('; ', {parts}), '')"


def first_message(rules: Sequence[Rule]) -> str:
    """Only the first failed message; null when none failed."""
    branches = " ".join(f"WHEN {cond} THEN {_message(msg)}" for cond, msg in rules)
    return f"CASE {branches} END"


def staged_messages(first: Sequence[Rule], then: Sequence[Rule]) -> str:
    """Messages of ``first``; the ``then`` rules apply only when all of ``first`` passed."""
    return f"coalesce({all_messages(first)}, {all_messages(then)})"
