"""Personal data in texts: regular expressions propose spans, checksums confirm them, context scores them.

Email and IP addresses, payment cards (Luhn), international phone numbers and bank accounts
(IBAN, mod 97). Nearby words such as "card" or "version" raise or lower a span's score.
Every pattern is searched in time linear in the text, however long its runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read

KINDS = ("email", "ip", "card", "phone", "iban")
#: Score of a confirmed span, words that raise it, and words that lower it.
SCORES = {
    "email": (0.9, ("mail", "contact", "write"), ("noreply", "no-reply")),
    "ip": (0.6, ("ip", "address", "host", "server"), ("version", "section", "release")),
    "card": (0.8, ("card", "visa", "mastercard", "credit", "payment"), ("isbn", "order", "tracking")),
    "phone": (0.7, ("phone", "tel", "call", "mobile", "fax"), ("isbn", "order")),
    "iban": (0.9, ("iban", "bank", "account", "konto"), ()),
}
#: Characters of a bank account number by length, with the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.1
REDACT_FROM = 0.5

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits whose start has failed, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
# What follows the last character may be a word, even without a space, but not a further digit.
_IBAN_OF = {country: re.compile(r"[A-Z0-9](?: ?[A-Z0-9]){%d}(?![0-9])" % (size - 1))
            for size, countries in IBAN_COUNTRIES.items() for country in countries.split()}
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        local = len(before) - len(before.rstrip(_LOCAL_CHARS))
        after = at + 1
        if local and (domain := _DOMAIN.match(text, at + 1)):
            after = domain.end()
            yield at - local, after
        at = text.find("@", after)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    for start in _IBAN.finditer(text):
        if start.start() >= after and (form := _IBAN_OF.get(start[1])):
            if (m := form.match(text, start.start())) and mod_97(m[0].replace(" ", "")):
                after = m.end()
                yield m.span()


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in _ibans(text))


def find_spans(text: str | None) -> list[dict]:
    """Confirmed spans by kind, then start: kind, start, end (code points, end exclusive), score."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        score, more, less = SCORES[kind]
        near = {w.lower() for w in _WORD.findall(text[max(0, start - CONTEXT_CHARS):start])}
        near |= {w.lower() for w in _WORD.findall(text[end:end + CONTEXT_CHARS])}
        score += CONTEXT_STEP * (not near.isdisjoint(more)) - 2 * CONTEXT_STEP * (not near.isdisjoint(less))
        found.append({"kind": kind, "start": start, "end": end, "score": round(min(score, 1.0), 2)})
    return found


def redact(text: str | None, threshold: float = REDACT_FROM) -> str | None:
    """``text`` with each span scored ``threshold`` or more replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the kind that starts first (the longest of these).
    """
    spans = sorted((s for s in find_spans(text) if s["score"] >= threshold), key=lambda s: (s["start"], -s["end"]))
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def personal_spans(text: Column) -> Column:
    """An array of the spans of personal data in each text; empty for a null text."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t) for t in texts.to_pylist()], pa.list_(_SPAN))

    return spans.asNondeterministic()(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of spans of each kind, their places and scores."""
    found = read(spark, folder, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "iban")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars`` (if there) counted anew where it changed."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t) for t in texts.to_pylist()], pa.string())

    clean = redacted.asNondeterministic()(F.col("text"))
    columns = docs.columns
    if "n_chars" not in columns:
        return docs.withColumn("text", clean)
    both = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), clean.alias("clean"))
    length = F.when(F.col("clean").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(F.length("clean"))
    new = {"text": F.col("clean"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return both.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))
