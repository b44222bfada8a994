"""Secrets: known formats, and strings that a battery of randomness tests can't tell from random keys.

Long strings are tested against the hypothesis that their characters are drawn
uniformly and independently from the alphabet of their inferred encoding: a
chi-squared test of the counts, a runs test and a serial correlation test.
Names, paths and numbers fail it.  Over all candidates of the corpus a
false-discovery rate bounds the share of real keys that are dismissed as
ordinary strings; evidence is weighted by length, since short strings give
less of it.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import count_kind, joined_spans, stage
from brickyard.sources.tables import read_table

KINDS = ("assign", "access", "hex")
DISMISSED_KEYS = 0.05  # false-discovery rate
USUAL_LENGTH = 32  # candidates of this length have weight 1
BINS = 50  # per unit of the negative logarithm

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
LEAST_LENGTH = 20  # the tests tell little about shorter strings
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{%d,}" % LEAST_LENGTH)
# A run in no encoding is read as a path of words and keys: parts without one pair of separators, or without both.
PARTS = [re.compile("[%s]{%d,}" % (chars, LEAST_LENGTH)) for chars in ("A-Za-z0-9_-", "A-Za-z0-9+/", "A-Za-z0-9")]

# Alphabets of encodings, from the smallest; a string has the first that holds all its characters.
ENCODINGS = {
    "base10": string.digits,
    "base16": "0123456789abcdef",
    "base16_upper": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64_url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

SPANS = "array<struct<kind string, start int, end int, evidence double>>"


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str, alphabet: str) -> float:
    """Probability of so odd a string if its characters were random: three tests, combined by Bonferroni."""
    n, k = len(text), len(alphabet)
    place = {c: i for i, c in enumerate(alphabet)}
    values = [place[c] for c in text]
    expected = n / k
    chi = sum((c - expected) ** 2 for c in Counter(values).values()) / expected + (k - len(set(values))) * expected
    # Wilson and Hilferty's normal approximation of chi-squared; only too uneven counts tell.
    freedom = k - 1
    uneven = math.erfc(((chi / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)) / math.sqrt(2)) / 2
    high = [v >= k / 2 for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    by_runs = two_sided((runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    mean = (k - 1) / 2
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / ((k * k - 1) / 12) / math.sqrt(n - 1)
    return min(1.0, 3 * min(uneven, by_runs, two_sided(serial)))


def evidence_against(text: str) -> float | None:
    """Evidence that ``text`` isn't random in its encoding, weighted by length; None if it is short or has no encoding."""
    encoding = encoding_of(text)
    if not encoding or len(text) < LEAST_LENGTH:
        return None
    p = max(randomness(text, ENCODINGS[encoding]), 1e-300)
    return -math.log(min(1.0, p * USUAL_LENGTH / len(text)))


def encoding_of(text: str) -> str | None:
    chars = set(text)
    return next((name for name, letters in ENCODINGS.items() if chars <= set(letters)), None)


def known(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Spans of known formats: start, order of the kind, end, and the secret itself."""
    for m in ASSIGN.finditer(text) if ":" in text or "=" in text else ():
        if len(m[1]) >= 8:
            yield m.start(), 0, m.end(), m[1]
    for m in ACCESS.finditer(text) if "AKIA" in text else ():
        if len(m[0]) >= 16:
            yield m.start(), 1, m.end(), m[0]
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end(), m[0]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Long runs that have an encoding, and such parts of the other runs; parts may overlap."""
    for m in CANDIDATE.finditer(text):
        if encoding_of(m[0]):
            yield m.span()
        else:
            yield from sorted({part.span() for parts in PARTS for part in parts.finditer(text, *m.span())})


def scanned(text: str) -> list[dict]:
    """Spans of known formats and candidates, each with its evidence against randomness."""
    spans = sorted(known(text))
    found = [{"kind": KINDS[k], "start": s, "end": e, "evidence": evidence_against(key)} for s, k, e, key in spans]
    for start, end in candidates(text):
        if not any(s < end and start < e for s, _, e, _ in spans):  # else reported already
            key = text[start:end]
            found.append({"kind": encoding_of(key), "start": start, "end": end, "evidence": evidence_against(key)})
    return sorted(found, key=lambda s: s["start"])


def scan_spans(texts: pa.Array) -> pa.Array:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])
    return pa.array([scanned(t.as_py() or "") for t in texts], pa.list_(span))


def ordinary_from(evidence: DataFrame, rate: float = DISMISSED_KEYS) -> float:
    """The least evidence that marks a string as ordinary, by the step-up rule over all rows of ``evidence``.

    Counts go into fine bins, so only their totals meet; a bin counts with its
    weakest evidence, which keeps the rate.
    """
    bins = evidence.groupBy(F.floor(F.col("evidence") * BINS).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    stronger = Window.partitionBy().orderBy(F.col("bin").desc())
    ranked = bins.withColumn("rank", F.sum("n").over(stronger)).withColumn("all", F.sum("n").over(Window.partitionBy()))
    least = ranked.filter(F.exp(-F.col("bin") / BINS) <= rate * F.col("rank") / F.col("all")).agg(F.min("bin")).first()[0]
    return math.inf if least is None else least / BINS


def with_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` without its text, and with an array of (kind, start, end, evidence) by start.

    Kinds are those in ``KINDS`` and, for strings that look random, their
    encoding.  Positions count code points, the end excluded.  Null and empty
    texts have no spans.  An existing column named ``spans`` is replaced.
    """
    found = stage(docs.withColumn(spans, F.arrow_udf(scan_spans, SPANS)(F.col(text))).drop(text), "secret-spans")
    candidates = found.select(F.explode(spans).alias("span")).select("span.evidence").filter("evidence is not null")
    ordinary = ordinary_from(candidates)
    return found.withColumn(spans, F.filter(spans, lambda s: s["kind"].isin(*KINDS) | (s["evidence"] < ordinary)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets in each document."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    common = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined_spans(common), 256).alias("base_sha256"), joined_spans(spans).alias("spans"))
