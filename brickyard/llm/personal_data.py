"""Personal data: patterns propose spans, checks confirm them, context words adjust their score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import count_kind, joined_spans
from brickyard.sources.tables import read_table

# Kinds whose check is enough; the others also need a context word nearby.
CONFIRMED = ("email", "ip", "card", "phone", "iban")
KINDS = (*CONFIRMED, "local_phone", "tax_id")
LEAST_SCORE = 0.6
NEARBY = 40  # characters on either side of a span that may hold a context word

LEAST_IBAN = 12  # characters without blanks

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
# A match starts where a run of digits does, so long runs aren't tried from each digit.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only looks ahead, since it may take in the words after a number, or another number.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
TAX_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|client", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto", re.I),
    "local_phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "tax_id": re.compile(r"ssn|social security|tax", re.I),
}

SPANS = "array<struct<kind string, start int, end int, score double>>"


def luhn(digits: str) -> bool:
    """Whether the digits, every second one from the right doubled, sum up to a multiple of ten."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved last and letters as 10 to 35, leaves 1 over 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Finds domains first, then reads the local part back from the ``@``: linear in the text."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers; of each match the longest part up to a blank, or to the end, that passes the check."""
    free = 0
    for m in IBAN.finditer(text):
        found = m[1]
        while m.start() >= free and len(account := found.replace(" ", "")) >= LEAST_IBAN:
            if mod97(account):
                free = m.start() + len(found)
                yield m.start(), free
            found = found.rpartition(" ")[0]


def digits_of(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass their kind's check, kind by kind and in order of position."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(m[0]) and 13 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(digits_of(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in ibans(text))
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("tax_id", TAX_ID)):
        yield from ((kind, *m.span()) for m in pattern.finditer(text))


def scored(text: str) -> list[dict]:
    """The spans to report: a check gives 0.6 (0.4 where there is only a pattern), a context word 0.3 more."""
    spans = []
    for kind, start, end in confirmed(text) if re.search("[0-9@]", text) else ():
        near = CONTEXT[kind].search(text, max(0, start - NEARBY), start) or CONTEXT[kind].search(text, end, end + NEARBY)
        score = (0.6 if kind in CONFIRMED else 0.4) + 0.3 * bool(near)
        if score >= LEAST_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def find_spans(texts: pa.Array) -> pa.Array:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return pa.array([scored(t.as_py() or "") for t in texts], pa.list_(span))


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind as in ``KINDS`` and then by start.

    Positions count code points, the end excluded.  Null and empty texts have
    no spans.  An existing column named ``spans`` is replaced.
    """
    return docs.withColumn(spans, F.arrow_udf(find_spans, SPANS)(F.col(text)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in each document."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    common = F.filter(spans, lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(joined_spans(common), 256).alias("base_sha256"), joined_spans(spans).alias("spans"))
