"""Rule-based classification columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring classes of a player season by points per game (strictly greater).
PLAYER_SCORING_THRESHOLDS = ((20, "star"), (15, "good"), (10, "average"))
# Quality classes of an actor year by mean film rating (strictly greater).
FILM_QUALITY_THRESHOLDS = ((8, "star"), (7, "good"), (6, "average"))

# Traffic channels: first rule whose substring occurs in the referrer wins,
# case-sensitive; a NULL referrer is direct traffic; nothing matched is Others.
# The Twitter short-link host t.co is matched as a whole host name, so that
# look-alikes such as bit.com (which contains the letters "t.co") stay Others.
TWITTER_HOST_PATTERN = r"(^|[/.])t\.co($|[/:?#])"
REFERRER_CHANNEL_RULES = (
    ("LinkedIn", ("linkedin", "lnk.in")),
    ("Direct", None),
    ("Instagram", ("instagram",)),
    ("Google", ("google",)),
    ("Twitter", ("re:" + TWITTER_HOST_PATTERN,)),
    ("Substack", ("substack",)),
    ("On Site", ("brightlane.io", "tealpost.dev")),
)
REFERRER_DEFAULT_CHANNEL = "Others"


def classify_threshold(value: Column, thresholds: Sequence[tuple[float, str]],
                       default: str = "bad") -> Column:
    """First label whose threshold ``value`` exceeds; NULL falls to ``default``."""
    expr = None
    for bound, label in thresholds:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def referrer_channel(referrer: Column, rules=REFERRER_CHANNEL_RULES,
                     default: str = REFERRER_DEFAULT_CHANNEL) -> Column:
    expr = None
    for label, needles in rules:
        if needles is None:
            cond = referrer.isNull()
        else:
            cond = None
            for needle in needles:
                hit = referrer.rlike(needle[3:]) if needle.startswith("re:") else referrer.contains(needle)
                cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def browser_class(browser_type: Column) -> Column:
    """'Bot' for crawler-like browser names, else the name itself."""
    return F.when(F.lower(browser_type).contains("bot"), F.lit("Bot")).otherwise(browser_type)


def url_path(url: Column) -> Column:
    """URL without its query string."""
    return F.split_part(url, F.lit("?"), F.lit(1))


def clean_host(host: Column) -> Column:
    return F.lower(F.trim(host))


def comment_starts_with(comment: Column, prefix: str) -> Column:
    """Leading blanks ignored; a NULL comment is false."""
    return F.coalesce(F.ltrim(comment).startswith(prefix), F.lit(False))
