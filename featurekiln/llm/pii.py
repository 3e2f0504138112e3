"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Email addresses, IPv4 addresses, payment cards and phone numbers that pass their checks are always
reported.  Bank account numbers (mod-97), short card numbers (Luhn) and access tokens are reported
when their score, raised by telling words just before them, reaches the threshold.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ["email", "ip", "card", "phone"]
EXTRA_KINDS = ["iban", "secret", "short_card"]
THRESHOLD = 0.5
#: Characters before a span that are searched for telling words.
CONTEXT_CHARS = 40

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+").match
# A start inside a run of digits can only match if the start of the run does, hence the look-behinds.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_iban_start = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})").search
_secret = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,255})(?![A-Za-z0-9])").finditer

#: Characters of a bank account number, without spaces, by its country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_iban_of_length = {n: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + rf"(?: ?[A-Z0-9]{{{n % 4}}})" * (n % 4 > 0) + r"\b").match for n in {*IBAN_LENGTHS.values()}}
_iban_of_any_length = re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b").match

#: Words before a span that make it likelier to be what it looks like.
CONTEXT_WORDS = {
    "iban": re.compile(r"iban|account|konto|cuenta|compte|bank", re.I),
    "secret": re.compile(r"token|secret|password|passwd|api[_ -]?key|access[_ -]?key|bearer|credential", re.I),
    "short_card": re.compile(r"card|visa|amex|mastercard|karte|tarjeta|carte", re.I),
}
#: Score of a confirmed span without context, and what a telling word adds.
SCORES = {"iban": (0.7, 0.3), "secret": (0.2, 0.6), "short_card": (0.1, 0.6)}


def luhn_valid(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _domain(text, at)):
            free = domain.end()
            found.append((start, free))
        at = text.find("@", at + 1)
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """Bank account numbers as long as their country's are, so words after one are no part of it."""
    found, at = [], 0
    while start := _iban_start(text, at):
        length = IBAN_LENGTHS.get(start.group()[:2])
        m = (_iban_of_length[length] if length else _iban_of_any_length)(text, start.start())
        if m and mod97_valid(m.group().replace(" ", "")):
            found.append(m.span())
            at = m.end()
        else:
            at = start.end()
    return found


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span in a text; offsets count code points."""
    spans = [("email", start, end, 1.0) for start, end in _emails(text)] if "@" in text else []
    proposed = []
    has_digits = False
    for m in _card(text):
        has_digits = True
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn_valid(digits):
            if len(digits) >= 16:
                spans.append(("card", m.start(), m.end(), 1.0))
            else:
                proposed.append(("short_card", m.start(), m.end()))
    if has_digits or any(d in text for d in "0123456789"):
        parts = lambda m: [part.lstrip("0") or "0" for part in m.group().split(".")]
        spans += [("ip", m.start(), m.end(), 1.0) for m in _ip(text) if all(len(p) <= 3 and int(p) <= 255 for p in parts(m))]
        if "+" in text:
            spans += [("phone", m.start(), m.end(), 1.0) for m in _phone(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
        proposed += [("iban", start, end) for start, end in _ibans(text)]
        proposed += [("secret", m.start(), m.end()) for m in _secret(text)]
    for kind, start, end in proposed:
        alone, telling = SCORES[kind]
        score = alone + telling * bool(CONTEXT_WORDS[kind].search(text, max(0, start - CONTEXT_CHARS), start))
        if score >= THRESHOLD:
            spans.append((kind, start, end, score))
    return spans


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, span)) for span in find_spans(text)] if text else [] for text in map(pa.StringScalar.as_py, texts)], kind)


def masked(text: str) -> str:
    """The text with each span replaced by its kind."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([text and masked(text) for text in map(pa.StringScalar.as_py, texts)], pa.string())


def find_personal_data(documents: DataFrame, text_column: str = "text", spans_column: str = "pii_spans") -> DataFrame:
    """Add ``spans_column``: every span found in the whole text, as kind, start, end (exclusive) and score.

    NULL and empty texts have no spans.  Other columns are kept; one of that name is replaced.
    """
    return documents.withColumn(spans_column, _spans(F.col(text_column)))


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span found in the text by its kind, such as ``<EMAIL>``; rows and other columns stay."""
    return documents.withColumn(text_column, _masked(F.col(text_column)))


def spans_of(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def joined_spans(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of the given kinds, by kind as listed, then start, joined by commas."""
    of_kind = [
        F.array_sort(F.transform(spans_of(spans, kind), lambda s: F.struct(s["start"], s["end"], s["kind"])))
        for kind in kinds
    ]
    return F.array_join(F.transform(F.concat(*of_kind), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
