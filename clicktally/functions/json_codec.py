"""JSON payload codec for click events, as Spark column expressions.

Decoding follows a strict object mapper:

* the payload must be one JSON object (whitespace around tokens allowed,
  keys in any order) whose keys are all event field names, exact case;
* ``timestamp``: absent or null gives 0, a JSON integer gives itself, a
  JSON string of digits (optionally after a minus) gives that integer;
  anything else, or a value beyond 64 bits, is rejected;
* text fields: a JSON string gives its text (escapes decoded, untrimmed),
  null or absent gives null, an array or object is rejected.

Well-typed payloads, nearly all of them, are read by one strict JSON parse
into a map of key to text; the rest are parsed into a ``VARIANT`` (Spark's binary
JSON form) whose exact JSON types decide the reason.  Everything runs in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.schema import EVENT_FIELDS, TEXT_FIELDS

# Reasons a payload cannot be counted, in the order they are tested.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
UNKNOWN_KEY = "unknown_key"
BAD_TIMESTAMP = "bad_timestamp"
BAD_FIELD = "bad_field"
NULL_PRODUCT = "null_product"

_SIGNED_DIGITS = r"^-?[0-9]+\z"


def _barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` through a one-row generator.

    Catalyst neither collapses projections nor pushes filters through a
    generator, so each expression here is evaluated exactly once per row
    however many later checks read it.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


# Strict reader options: no single quotes, NaN, comments or unquoted names.
_STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}


def _end(text: Column) -> Column:
    """The key that follows a payload in its array; no payload can hold the hash of itself."""
    return F.concat(F.lit("end of "), F.xxhash64(text).cast("string"))


def _wrapped(text: Column) -> Column:
    """The payload as the first element of an array whose second marks the end.

    JSON readers stop after the first complete value and ignore what
    follows.  Inside the array, trailing text is a syntax error or closes
    the array before the end mark, so a payload is one JSON value exactly
    when its wrapped form parses to itself and the mark.
    """
    return F.concat(F.lit("["), text, F.lit(',{"'), _end(text), F.lit('":""}]'))


def _slow_path(text: Column, fast: Column, ignore_unknown: bool) -> dict[str, Column]:
    """Exact per-field checks for payloads off the fast path (a few percent).

    The payload is parsed into a ``VARIANT`` whose JSON types are exact.
    Each expression is wrapped in ``CASE WHEN NOT fast`` so that it is only
    evaluated for those payloads.
    """
    whole = F.try_parse_json(_wrapped(text))
    mark = F.try_variant_get(whole, "$[1]", "map<string,string>")
    one_value = F.coalesce(F.map_contains_key(mark, _end(text)), F.lit(False)) & F.try_variant_get(whole, "$[2]", "variant").isNull()
    v = F.try_variant_get(whole, "$[0]", "variant")
    m = F.try_variant_get(v, "$", "map<string,variant>")
    names = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    ts_raw = F.element_at(m, F.lit("timestamp"))
    ts_kind = F.schema_of_variant(ts_raw)
    ts_text = F.try_variant_get(ts_raw, "$", "string")
    ts = (
        F.when(ts_raw.isNull() | (ts_kind == "VOID"), F.lit(0).cast("bigint"))
        .when(ts_kind == "BIGINT", F.try_variant_get(ts_raw, "$", "bigint"))
        .when((ts_kind == "STRING") & ts_text.rlike(_SIGNED_DIGITS), ts_text.try_cast("bigint"))
    )
    nested = F.lit(False)
    for name in TEXT_FIELDS:
        kind = F.schema_of_variant(F.element_at(m, F.lit(name)))
        nested = nested | F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))
    reason = (
        F.when(~one_value, F.lit(NOT_JSON))
        .when(m.isNull(), F.lit(NOT_OBJECT))
        .when(F.lit(not ignore_unknown) & (F.size(F.array_except(F.map_keys(m), names)) > 0), F.lit(UNKNOWN_KEY))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(nested, F.lit(BAD_FIELD))
    )
    texts = {f"_slow_{n}": F.when(~fast, F.try_variant_get(m[n], "$", "string")) for n in TEXT_FIELDS}
    return {"_slow_reason": F.when(~fast, reason), "_slow_ts": F.when(~fast, ts), **texts}


def _fast_timestamp(raw: Column) -> Column:
    """Payload time from the fast reader's text of ``timestamp`` (null when not plain)."""
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).when(raw.rlike(_SIGNED_DIGITS), raw.try_cast("bigint"))


def with_parsed_payload(df: DataFrame, value: str = "value", ignore_unknown: bool = False) -> DataFrame:
    """Adds the staged parse of each payload.

    Fast path, for every payload: one strict ``from_json`` of the wrapped
    payload into a map gives every key and each value as text (an object
    or array value as its JSON text).  A payload is decoded there when it is exactly one object
    whose keys are all field names, whose ``timestamp`` is absent, null or
    an integer, and whose text fields are not objects or arrays.  Any other
    payload (a few percent) goes through :func:`_slow_path`, which gives the
    exact reason or the exact decoded values.
    """
    text = F.col(value).cast("string")
    parsed = _barrier(df, _arr=F.from_json(_wrapped(text), "array<map<string,string>>", _STRICT))
    parsed = _barrier(parsed, _pairs=F.when((F.size("_arr") == 2) & F.map_contains_key(F.get("_arr", F.lit(1)), _end(text)), F.col("_arr")[0]))
    pairs = F.col("_pairs")
    names = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    row = F.struct(*[F.element_at(pairs, F.lit(n)).alias(n) for n in EVENT_FIELDS])
    plain_texts = F.lit(True)
    for n in TEXT_FIELDS:
        field = F.element_at(pairs, F.lit(n))
        plain_texts = plain_texts & (field.isNull() | ~(field.startswith("{") | field.startswith("[")))
    fast = (
        F.col(value).isNotNull()
        & pairs.isNotNull()
        & (F.lit(ignore_unknown) | (F.size(F.array_except(F.map_keys(pairs), names)) == 0))
        & _fast_timestamp(F.element_at(pairs, F.lit("timestamp"))).isNotNull()
        & plain_texts
    )
    staged = _barrier(parsed, _fast=F.coalesce(fast, F.lit(False)), _row=row)
    return _barrier(staged, **_slow_path(text, F.col("_fast"), ignore_unknown))


def decoded_columns(value: str = "value") -> tuple[Column, Column]:
    """(reason, event) for a frame prepared by :func:`with_parsed_payload`.

    ``reason`` is null for a good payload, else the first failing check;
    ``event`` is the decoded event struct, null for a bad payload.
    """
    fast = F.col("_fast")
    reason = (
        F.when(F.col(value).isNull(), F.lit(NULL_VALUE))
        .when(~fast, F.col("_slow_reason"))
    )
    ts = F.when(fast, _fast_timestamp(F.col("_row.timestamp"))).otherwise(F.col("_slow_ts"))
    texts = [F.when(fast, F.col(f"_row.{n}")).otherwise(F.col(f"_slow_{n}")).alias(n) for n in TEXT_FIELDS]
    event = F.struct(ts.alias("timestamp"), *texts)
    return reason, F.when(reason.isNull(), event)


def decode(df: DataFrame, value: str = "value", ignore_unknown: bool = False) -> DataFrame:
    """``df`` plus ``reason`` and ``event`` columns for its payload column.

    With ``ignore_unknown``, keys that are no field names are passed over,
    whatever they hold, instead of making a payload bad.
    """
    prepared = with_parsed_payload(df, value, ignore_unknown)
    reason, event = decoded_columns(value)
    return prepared.select(*df.columns, reason.alias("reason"), event.alias("event"))


def encode(event: Column | None = None) -> Column:
    """UTF-8 JSON bytes of an event: all eight keys in field order, nulls written.

    ``event`` defaults to a struct of the eight event columns of the frame.
    """
    if event is None:
        event = F.struct(*[F.col(n) for n in EVENT_FIELDS])
    return F.to_json(event, {"ignoreNullFields": "false"}).cast("binary")


__all__ = [
    "BAD_FIELD",
    "BAD_TIMESTAMP",
    "NOT_JSON",
    "NOT_OBJECT",
    "NULL_PRODUCT",
    "NULL_VALUE",
    "UNKNOWN_KEY",
    "decode",
    "decoded_columns",
    "encode",
    "with_parsed_payload",
]
