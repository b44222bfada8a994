"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the whole text, so the rules
run inside the scan's stage, without a shuffle and without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import WORD, words_of
from brickyard.sources.tables import read_table

WINDOW = 8  # words in a window that counts as repeated when the text holds it again

# Common function words of prose, by language.
STOP_WORDS = {
    "en": "the of and to in is was for on with as by at an be this that are from or it not which have has",
    "de": "der die das und ist von zu den mit im ein eine für auf nicht des dem sich",
    "fr": "le la les un une du et est que qui pour dans par sur au pas avec il elle de en",
    "es": "el los las una y es por con para se lo del al como más de en la que un",
}

# measure: (least value, largest value); None leaves a side open.  A text with a value outside is rejected.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (20, None),
    "mean_word_chars": (1.5, 25),
    "symbols_per_word": (None, 0.25),
    "stop_word_share": (0.03, None),
    "duplicate_line_share": (None, 0.5),
    "repeated_word_share": (None, 0.3),
}


def _pairs(values: Column, shift: int, function) -> Column:
    """``function`` of each value and the one ``shift`` places later (null past the end)."""
    return F.zip_with(values, F.slice(values, shift + 1, F.greatest(F.size(values), F.lit(1))), function)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` holds a hash for each start."""
    numbered = F.sort_array(F.zip_with(windows, F.sequence(F.lit(1), F.size(windows)),
                                       lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.array_sort(F.array_distinct(F.flatten(_pairs(
        numbered, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
        .otherwise(F.array().cast("array<int>"))))))
    covered = _pairs(starts, 1, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def with_measures(docs: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """``docs`` with counts and ratios of each whole text; a null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    ratios named in ``THRESHOLDS``.  Ratios of a text without words are 0.
    ``lang`` names the column of language codes ('en', 'en-GB'): stop words, in
    upper or lower case, may come from any list, since texts quote each other's
    languages, but their share is null where the text's own language has no
    list or isn't known.  Existing columns of these names are replaced.
    """
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    language = F.lower(F.substring_index(lang, "-", 1)) if lang else F.lit(None).cast("string")
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumns({"__words": words_of(whole), "__lines": lines}).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__n_lines": F.size("__lines"),
        "__stop": F.when(language.isin(*STOP_WORDS), F.size(F.filter("__words", lambda w: F.lower(w).isin(stop_words)))),
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
    }).drop("__words", "__lines")
    for shift in (1, 2, 4):  # hashes of 2, 4, then 8 words
        out = out.withColumn("__hashes", _pairs(F.col("__hashes"), shift, lambda a, b: F.xxhash64(a, b)))
    out = out.withColumn("__hashes", F.slice("__hashes", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")))
    repeats = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    out = out.withColumn("n_repeat_words", F.when(repeats, _repeated_words(F.col("__hashes"))).otherwise(0).cast("long"))
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))
    return out.withColumns({
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": F.when(F.col("__stop").isNotNull(), per("__stop", "n_words")),
        "duplicate_line_share": per("n_dup_lines", "__n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }).drop("__n_lines", "__stop", "__hashes")


def passes(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """The threshold table as one condition over the measures; one that is null rejects nothing."""
    tests = [F.col(name) >= low for name, (low, _) in thresholds.items() if low is not None]
    tests += [F.col(name) <= high for name, (_, high) in thresholds.items() if high is not None]
    return reduce(lambda a, b: a & b, [F.coalesce(test, F.lit(True)) for test in tests], F.lit(True))


def judge(docs: DataFrame, text: str = "text", thresholds: dict | None = None, lang: str | None = None) -> DataFrame:
    """``docs`` with the measures and ``kept``: whether every measure lies within ``thresholds``."""
    return with_measures(docs, text, lang).withColumn("kept", passes(thresholds or THRESHOLDS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for each document.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated windows; ``kept`` also needs all other thresholds.
    """
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), lang="lang")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
        "symbols_per_word", "stop_word_share", "duplicate_line_share")
