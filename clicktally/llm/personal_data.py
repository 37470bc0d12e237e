"""Personal data in text: patterns propose, checksums confirm, context scores.

Kinds found by pattern and check alone: e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international phone numbers.  Two further kinds:
bank account numbers (IBAN, confirmed modulo 97), and national identity
numbers ``ddd-dd-dddd``, which have no checksum and count only where the
words around them raise their score to ``KEEP_SCORE``.

Every pattern runs in time linear in the text: a run of digits is entered
only at its start and never given back, and an e-mail address is found from
its at sign.  Offsets count code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.llm.columns import text_column

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
#: Characters of an account number by its country; text that follows it may look like more of it.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
IBAN_OF = {n: re.compile(r"[A-Z0-9](?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (n - 1)) for n in set(IBAN_LENGTHS.values())}
NATIONAL_ID = re.compile(r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: How sure a kind is on its own, and the words nearby that make it surer.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social", "security", "identity", "passport"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
KEEP_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Whether the card checksum holds."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the account number's checksum holds: letters count from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        # The local part: the longest run before the at sign, read backwards
        # in growing steps, that no earlier address has taken.
        start, step = at, 64
        while start > done:
            low = max(done, start - step)
            size = LOCAL.match(text[low:start][::-1]).end()
            start, step = start - size, 4 * step
            if start > low:
                break
        if start < at:
            done = match.end()
            yield start, done


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of exactly their country's length."""
    done = 0
    for start in IBAN.finditer(text):
        length = IBAN_LENGTHS.get(start[0][:2])
        if length and start.start() >= done:
            match = IBAN_OF[length].match(text, start.start())
            if match and mod97(match[0].replace(" ", "")):
                done = match.end()
                yield match.span()


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of every kind that pass their checks, kind by kind."""
    for start, end in emails(text):
        yield "email", start, end
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if 14 <= match.end() - match.start() <= 37 and 14 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for match in NATIONAL_ID.finditer(text):
        yield "national_id", *match.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own certainty, raised by a context word within CONTEXT_CHARS."""
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = re.findall(r"[a-z]+", near.lower())
    return min(1.0, PRIOR[kind] + CONTEXT_BONUS * any(w in CONTEXT[kind] for w in words))


def find(text: str | None) -> list[dict]:
    """Spans in order of their start, then of their kind in KINDS."""
    spans = [
        {"kind": kind, "start": start, "end": end, "score": score(text, kind, start, end)}
        for kind, start, end in (proposals(text) if text else ())
    ]
    spans = [s for s in spans if s["score"] >= KEEP_SCORE]
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind, such as ``<email>``.

    Overlapping spans become one placeholder, named for the first of them.
    """
    out, done = [], 0
    for span in find(text):
        if span["start"] >= done:
            out += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]]) if out else text


SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def spans(text: Column) -> Column:
    """Column of the personal data in a text; empty for a null or empty text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    return text_column(lambda: lambda texts: [find(t) for t in texts], SPANS, kind)(text)


def masked(text: Column) -> Column:
    """Column of the texts with personal data replaced by placeholders; null stays null."""
    return text_column(lambda: lambda texts: [mask(t) for t in texts], "string", pa.string())(text)


def listed(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as text: kind:start:end, joined by commas."""
    kept: Callable[[Column], Column] = lambda s: s["kind"].isin(*kinds)
    texts = F.transform(F.filter(found, kept), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(texts, ",")
