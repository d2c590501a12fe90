"""JSON document fields as Spark SQL expressions.

Documents are parsed once into a VARIANT column. The source systems are
dynamically typed, so the rules below look at the runtime JSON type of a value:
a missing key, a JSON null, an empty string and a value of the other type are
four different cases.

Every helper takes and returns Spark SQL expression text (for example
``"`_f_retailer`"``); a transform composes its whole projection as text and
hands it to ``selectExpr`` in one call, so building a plan costs one JVM call
per projection instead of one per expression node. Nothing here runs Python
per row: the text becomes native Catalyst expressions.

Terms used across the transforms:
  truthy  - not missing, not JSON null, not "", not 0, not false, not [] and not {}.
  text    - the value rendered as text (a string as is, a number in decimal).
  L(x)    - the text of x parsed wholly as a signed 64-bit integer, else null.
"""

from __future__ import annotations

_NUMBER_KINDS = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_LONG_TEXT = "^[+-]?[0-9]+$"


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse(doc: str) -> str:
    """JSON text to VARIANT; null when the text is not valid JSON."""
    return f"try_parse_json({doc})"


def field(v: str, path: str) -> str:
    """The value at a JSON path (e.g. ``$.reloadAmount.amount``) as VARIANT.

    SQL null when the key is missing; a JSON null stays a variant null.
    """
    return f"try_variant_get({v}, {lit(path)}, 'variant')"


# Fields whose kind and text were extracted once into their own columns:
# field expression -> (kind expression, text expression).
_PRECOMPUTED: dict[str, tuple[str, str]] = {}


def register_precomputed(field_expr: str, kind_expr: str, text_expr: str) -> None:
    _PRECOMPUTED[field_expr] = (kind_expr, text_expr)


def kind(x: str) -> str:
    """Runtime JSON type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), ARRAY<...> or OBJECT<...>; SQL null when missing."""
    pre = _PRECOMPUTED.get(x)
    return pre[0] if pre else f"schema_of_variant({x})"


def text(x: str) -> str:
    """Null-safe text of any value (null for missing or JSON null)."""
    pre = _PRECOMPUTED.get(x)
    return pre[1] if pre else f"try_variant_get({x}, '$', 'string')"


def is_present(x: str) -> str:
    """True when the key exists and is not JSON null. Never null."""
    return f"coalesce(NOT ({x} IS NULL OR is_variant_null({x})), false)"


def is_string(x: str) -> str:
    return f"coalesce({kind(x)} = 'STRING', false)"


def is_number(x: str) -> str:
    return f"coalesce({kind(x)} RLIKE {lit(_NUMBER_KINDS)}, false)"


def as_double(x: str) -> str:
    return f"try_variant_get({x}, '$', 'double')"


def truthy(x: str) -> str:
    """True unless the value is missing, null, "", 0, false, [] or {}. Never null."""
    k = kind(x)
    return (
        f"coalesce(CASE WHEN {k} = 'STRING' THEN {text(x)} != '' "
        f"WHEN {k} = 'BOOLEAN' THEN try_variant_get({x}, '$', 'boolean') "
        f"WHEN {k} RLIKE {lit(_NUMBER_KINDS)} THEN {as_double(x)} != 0 "
        f"WHEN startswith({k}, 'ARRAY') THEN size(try_variant_get({x}, '$', 'array<variant>')) > 0 "
        f"WHEN startswith({k}, 'OBJECT') THEN {k} != 'OBJECT<>' "
        f"ELSE false END, false)"
    )


def truthy_text(x: str) -> str:
    """The text of a truthy value, else null."""
    return f"CASE WHEN {truthy(x)} THEN {text(x)} END"


def nonempty_text(x: str) -> str:
    """The text of a value when that text is non-empty (``0`` and ``false`` survive)."""
    return f"nullif({text(x)}, '')"


def string_or_null(x: str) -> str:
    """The value if it is a JSON string (``""`` included), else null."""
    return f"CASE WHEN {is_string(x)} THEN {text(x)} END"


def non_empty_string(x: str) -> str:
    """True when the value is a JSON string other than ``""``. Never null."""
    return f"({is_string(x)} AND coalesce({text(x)} != '', false))"


def parse_long_text(s: str) -> str:
    """A text parsed wholly as a signed 64-bit integer; null otherwise.

    Blanks, fractions, exponents, surrounding spaces and values outside the
    64-bit range all give null.
    """
    return f"CASE WHEN {s} RLIKE {lit(_LONG_TEXT)} THEN try_cast({s} AS BIGINT) END"


def long_of(x: str) -> str:
    """L(x): the text of a JSON value parsed wholly as a long."""
    return parse_long_text(text(x))


def truncated_long(x: str) -> str:
    """A JSON Number truncated toward zero to a long; null for non-numbers."""
    return f"CASE WHEN {is_number(x)} THEN try_cast(try_variant_get({x}, '$', 'decimal(38,6)') AS BIGINT) END"


def number_or_numeric_text(x: str) -> str:
    """A Number, or a string that reads as a number, as double."""
    return (
        f"CASE WHEN {is_number(x)} THEN {as_double(x)} "
        f"WHEN {is_string(x)} THEN try_cast({text(x)} AS DOUBLE) END"
    )


def canonical_object(v: str, without: tuple[str, ...]) -> str:
    """Text of a JSON object less some of its top-level keys; equal for equal values.

    VARIANT sorts keys and drops white space and trailing zeros. Only numbers with an
    exponent are left: it prints those as doubles (1000.0, 1.0E10), so they are rewritten.
    """
    keys = ", ".join(map(lit, without))
    kept = f"map_filter(try_variant_get({v}, '$', 'map<string,variant>'), (k, x) -> NOT array_contains(array({keys}), k))"
    # Strings whole, numbers whole, and what stands between them.
    tokens = r"""regexp_extract_all(j, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][-+.0-9E]*+|[^"0-9-]++', 0)"""
    # The first scale that holds the number exactly.
    exact = [f"try_cast(t AS DECIMAL(38,{scale}))" for scale in (18, 37, 0)]
    plain = coalesce(*(when(f"CAST({x} AS DOUBLE) = try_cast(t AS DOUBLE)", f"CAST({x} AS STRING)") for x in exact))
    short = rf"regexp_replace({plain}, r'\.0*$|(\.[0-9]*?)0+$', '$1')"
    rewritten = rf"transform({tokens}, t -> CASE WHEN t RLIKE r'^-?[0-9].*(E|\.0$)' THEN coalesce({short}, t) ELSE t END)"
    return (
        f"transform(array(to_json(to_variant_object({kept}))), "
        rf"j -> CASE WHEN j RLIKE r'[0-9]E|\.0[^0-9]' THEN array_join({rewritten}, '') ELSE j END)[0]"
    )


def trim_control(s: str) -> str:
    """Trim leading and trailing characters U+0000 to U+0020 (as Java's trim)."""
    return f"regexp_replace({s}, r'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '')"


def blank_after_trim(s: str) -> str:
    """True when a text is null or has only characters up to U+0020."""
    return f"coalesce({trim_control(s)} = '', true)"


def not_(cond: str) -> str:
    return f"(NOT {cond})"


def and_(*conds: str) -> str:
    return "(" + " AND ".join(conds) + ")"


def or_(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


def coalesce(*exprs: str) -> str:
    return "coalesce(" + ", ".join(exprs) + ")"


def when(cond: str, value: str, otherwise: str | None = None) -> str:
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"CASE WHEN {cond} THEN {value}{tail} END"


def is_null(x: str) -> str:
    return f"({x} IS NULL)"
