import datetime as dt

from pyspark.sql import functions as F

from brickyard.functions.bits import bits_text, datelist_to_bits, any_bits, WEEKLY_MASK, DAILY_MASK
from brickyard.functions.classify import (FILM_QUALITY_THRESHOLDS, PLAYER_SCORING_THRESHOLDS, browser_class,
                                          classify_threshold, comment_starts_with, referrer_channel, url_path)
from brickyard.functions.network import ipv4_to_long
from brickyard.functions.text import plain_number
from brickyard.functions.times import parse_stream_event_time, parse_web_event_time, utc_date, week_start_monday


def test_referrer_channels_follow_rule_order(spark):
    cases = [("https://www.linkedin.com/", "LinkedIn"), ("https://lnk.in/x", "LinkedIn"), (None, "Direct"),
             ("https://www.instagram.com/", "Instagram"), ("https://www.google.com/", "Google"),
             ("https://www.Google.com/", "Others"), ("http://t.co/abc", "Twitter"), ("https://bit.com/pinned", "Others"), ("https://t.co", "Twitter"),
             ("https://tealpost.substack.com/p/x", "Substack"), ("https://brightlane.io/a", "On Site"),
             ("https://www.tealpost.dev/", "On Site"), ("  https://www.google.com/  ", "Google"),
             ("https://news.example/", "Others"), ("https://google.t.co", "Google"), ("https://bit.t.co/x", "Twitter")]
    df = spark.createDataFrame(cases, "referrer string, expected string")
    got = df.select(referrer_channel(F.col("referrer")).alias("c"), "expected").collect()
    assert [r.c for r in got] == [r.expected for r in got]


def test_browser_class_and_thresholds(spark):
    df = spark.createDataFrame([("Googlebot", 21.0), ("Chrome", 20.0), (None, None), ("YandexBOT", 10.5)],
                               "b string, pts double")
    got = df.select(browser_class(F.col("b")).alias("b"),
                    classify_threshold(F.col("pts"), PLAYER_SCORING_THRESHOLDS).alias("c")).collect()
    assert [(r.b, r.c) for r in got] == [("Bot", "star"), ("Chrome", "good"), (None, "bad"), ("Bot", "average")]
    films = spark.createDataFrame([(8.0,), (8.1,), (6.0,)], "r double").select(
        classify_threshold(F.col("r"), FILM_QUALITY_THRESHOLDS).alias("c")).collect()
    assert [r.c for r in films] == ["good", "star", "bad"]


def test_time_parsing_is_utc_and_strict(spark):
    df = spark.createDataFrame([("2023-03-04 03:38:53.924",), ("2023-03-04 03:38:53 UTC",), ("",), ("soon",),
                                (None,)], "t string")
    got = df.select(parse_web_event_time(F.col("t")).alias("ts")).select(
        F.unix_millis("ts").alias("ms"), utc_date(F.col("ts")).alias("d")).collect()
    base = int(dt.datetime(2023, 3, 4, 3, 38, 53, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r.ms for r in got] == [base + 924, base, None, None, None]
    assert got[0].d == dt.date(2023, 3, 4)
    s = spark.createDataFrame([("2023-06-05T00:00:56.480Z",), ("2023-06-05 02:04:11",)], "t string")
    assert [r.ts is not None for r in s.select(parse_stream_event_time(F.col("t")).alias("ts")).collect()] == [True, False]


def test_week_start_and_url_path(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),), (dt.date(2023, 1, 8),)], "d date")
    assert [r.w for r in df.select(week_start_monday(F.col("d")).alias("w")).collect()] == [
        dt.date(2022, 12, 26), dt.date(2023, 1, 2), dt.date(2023, 1, 2)]
    u = spark.createDataFrame([("/signup?x=1",), ("/signup",), (None,)], "u string")
    assert [r.p for r in u.select(url_path(F.col("u")).alias("p")).collect()] == ["/signup", "/signup", None]


def test_activity_bits_examples(spark):
    as_of = dt.date(2023, 3, 31)
    days = lambda *ds: [as_of - dt.timedelta(days=d) for d in ds]
    df = spark.createDataFrame([(days(0, 2, 7),), (days(7),), (days(0, 0, 40),), ([],)], "dates array<date>")
    got = df.select(datelist_to_bits(F.col("dates"), F.lit(as_of)).alias("b")).select(
        "b", bits_text(F.col("b")).alias("t"), any_bits(F.col("b"), WEEKLY_MASK).alias("w"),
        any_bits(F.col("b"), DAILY_MASK).alias("d")).collect()
    assert got[0].b == 0xA1000000 and got[0].w and got[0].d
    assert got[1].b == 0x01000000 and not got[1].w and not got[1].d
    assert got[2].b == 0x80000000, "repeated dates are OR-ed, never added"
    assert got[3].b == 0 and got[3].t == "0" * 32


def test_ipv4_and_numbers_and_comments(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("2001:db8::1",), (None,),
                                ("1.2.3",)], "ip string")
    assert [r.n for r in df.select(ipv4_to_long(F.col("ip")).alias("n")).collect()] == [
        16909060, 4294967295, None, None, None, None]
    nums = spark.createDataFrame([(105.0,), (0.5,), (0.0,), (-12.25,), (None,)], "x double")
    assert [r.s for r in nums.select(plain_number(F.col("x")).alias("s")).collect()] == ["105", "0.5", "0", "-12.25", None]
    c = spark.createDataFrame([("  DNP - Coach",), ("DND",), (None,), ("NWT ",)], "c string")
    assert [r.f for r in c.select(comment_starts_with(F.col("c"), "DNP").alias("f")).collect()] == [True, False, False, False]
