"""RFC 4180 handling of one CSV log line as Spark column expressions.

A line is cut into raw tokens with a single regular expression, evaluated in
the JVM.  A comma is put in front of the line so that every token starts
with a comma and no match is ever empty, which keeps the tokenizer exact on
empty fields.  A token is either

* quoted: an opening quote, then anything but a lone quote (a doubled quote
  stands for one), then optionally a closing quote and any text up to the
  next comma (kept in the same field), or, when the quote is never closed,
  everything to the end of the line; or
* unquoted: anything up to the next comma.

A line is *well formed* when every quoted token closes its quote right before
a comma or the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.schema import EVENT_FIELDS

# One field per match; group 1 is the raw token without its leading comma.
# Quoted text is written as ``[^"]*(?:""[^"]*)*`` (the unrolled form of
# "non-quotes or doubled quotes"): Java's engine loops over a character
# class without recursing, so very long quoted fields cannot exhaust the
# stack.
TOKEN_PATTERN = r'(?s),("[^"]*(?:""[^"]*)*(?:"[^,]*)?|[^,]*)'
# A quoted token: inner text, closing quote (if any), text after the close.
QUOTED_PATTERN = r'(?s)^"([^"]*(?:""[^"]*)*)(")?(.*)$'
# A whole line whose quoted fields all close right before a comma or the end.
WELL_FORMED_PATTERN = (
    r'(?s)^(?:"[^"]*(?:""[^"]*)*"|[^",][^,]*|)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",][^,]*|))*\z'
)
# A quoted token that closes its quote at its very end.
CLOSED_QUOTED_PATTERN = r'(?s)^"[^"]*(?:""[^"]*)*"\z'
# A base-10 integer as the log writes it: optional sign, digits, no spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def tokens(line: Column) -> Column:
    """Raw field tokens of a line, quotes still in place.

    A line without any quote character is split on commas directly, which
    is much cheaper than the tokenizing expression and gives the same
    tokens; only lines holding a quote go through the regular expression.
    """
    return F.when(
        F.instr(line, '"') == 0, F.split(line, ",", -1)
    ).otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(TOKEN_PATTERN), 1))


def _is_quoted(token: Column) -> Column:
    return F.startswith(token, F.lit('"'))


def token_value(token: Column) -> Column:
    """Field value of one token: null when empty and unquoted, else unquoted text."""
    inner = F.regexp_extract(token, QUOTED_PATTERN, 1)
    after = F.regexp_extract(token, QUOTED_PATTERN, 3)
    lenient = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)
    closed = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(token.isNull() | (token == ""), F.lit(None).cast("string"))
        .when(~_is_quoted(token), token)
        .when(token.rlike(CLOSED_QUOTED_PATTERN), closed)
        .otherwise(lenient)
    )


def token_is_well_formed(token: Column) -> Column:
    """True unless the token opens a quote that is not closed at its end."""
    return ~_is_quoted(token) | token.rlike(CLOSED_QUOTED_PATTERN)


def parse_long(text: Column) -> Column:
    """64-bit value of integer text, null when it is not such an integer."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint"))


def parse_tokens(line: Column, toks: Column) -> Column:
    """Struct describing one line from its raw tokens (see :func:`tokens`).

    ``reason`` is null for a good line, else ``quoting``, ``field_count`` or
    ``timestamp``, the first that applies; an empty line has reason ``empty``.
    ``fields`` holds the first eight field values (missing ones null) and
    ``ts`` the first field as a 64-bit integer when it is one.

    ``toks`` should be a column computed once per row (for example behind a
    generator) so that the tokenizer is not re-evaluated for every field.
    """
    first = [F.get(toks, i) for i in range(len(EVENT_FIELDS))]
    values = [token_value(t) for t in first]
    n_fields = F.size(toks)
    ts = parse_long(values[0])
    fast_good = (n_fields == len(EVENT_FIELDS)) & ts.isNotNull()
    for t in first:
        fast_good = fast_good & token_is_well_formed(t)
    reason = (
        F.when(line.isNull() | (line == ""), F.lit("empty"))
        .when(fast_good, F.lit(None).cast("string"))
        .when(~line.rlike(WELL_FORMED_PATTERN), F.lit("quoting"))
        .when(n_fields != len(EVENT_FIELDS), F.lit("field_count"))
        .otherwise(F.lit("timestamp"))
    )
    return F.struct(
        n_fields.cast("int").alias("n_fields"),
        reason.alias("reason"),
        ts.alias("ts"),
        F.struct(*[v.alias(name) for v, name in zip(values, EVENT_FIELDS)]).alias("fields"),
    )


def split_on_every_comma(line: Column) -> Column:
    """Pieces of a line split at every comma, trailing commas removed first.

    This is the replay loader's rule: quoting is ignored, so a quoted comma
    splits its field and quote characters stay in the pieces.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def quote_field(value: Column) -> Column:
    """CSV text of one field: quoted when it holds a comma, quote or line break.

    Null becomes an empty unquoted field and an empty string a quoted empty
    field, so that both read back as they were written.
    """
    needs_quotes = value.rlike('[",\\r\\n]') | (value == "") | value.startswith('"')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def format_line(*fields: Column) -> Column:
    """One CSV line from field columns, quoting as needed."""
    return F.concat_ws(",", *[quote_field(f.cast("string")) for f in fields])
