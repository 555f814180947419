import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from keepwell.functions import dates, distance, html, json_text, money, text
from keepwell.operators.loads import append_feeds


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr).collect()[0][0]


def test_text_functions(spark):
    assert one(spark, text.fold_accents("x"), "Peña Ørsted ß é") == "Pena rsted  e"
    assert one(spark, text.strip_non_ascii("x"), "Zoë") == "Zo"
    assert one(spark, text.normalize_phone("x"), "+1 (555) 123-4567 ext") == "5551234567"
    assert one(spark, text.normalize_phone("x"), "none") is None
    assert one(spark, text.resource_id("x"), "https://h/api/v2/net_devices/123/") == 123
    assert one(spark, text.resource_id("x"), "https://h/api/v2/net_devices/123") is None
    assert one(spark, text.safe_name("x"), " Router #1: main/β ") == "Router _1_ main_β"
    assert one(spark, text.compact_values(F.lit("1"), F.lit(""), F.col("x"), F.lit("1")), None) == ["1"]
    assert one(spark, text.trim_controls("x"), "\t AB-1 \x01") == "AB-1"


def test_money_and_json(spark):
    assert one(spark, money.parse_currency("x"), "$1,234.50") == Decimal("1234.50")
    assert one(spark, money.parse_currency("x"), "(12.00)") == Decimal("-12.00")
    for text, value in {" -$1.005 ": "-1.01", "($1,2,3.4)": "-123.40", "0.0049999": "0.00", "7,": "7.00", "1-2": None, "$-5": None, "(-5)": None, "1 2": None, "abc": None, "": None, "(5": None, "5.": None}.items():
        assert one(spark, money.parse_currency("x"), text) == (value and Decimal(value)), text
    assert one(spark, json_text.is_json(F.col("x")), '{"a": 1}') is True
    assert one(spark, json_text.is_json(F.col("x")), "{'a': 1}") is False
    assert one(spark, json_text.is_json(F.col("x")), None) is False


def test_dates(spark):
    ddl = "d date"
    wed = dt.date(2026, 1, 7)
    p = one(spark, dates.pay_periods("d"), wed, ddl)
    assert (p.current_end, p.previous_end, p.window_start) == (dt.date(2026, 1, 10), dt.date(2026, 1, 3), dt.date(2025, 12, 21))
    assert one(spark, dates.pay_period_end("d"), dt.date(2026, 1, 10), ddl) == dt.date(2026, 1, 10)
    assert one(spark, dates.weekly_backfill(F.col("d"), F.lit(dt.date(2026, 1, 20))), dt.date(2026, 1, 1), ddl) == [
        dt.date(2026, 1, 1), dt.date(2026, 1, 8), dt.date(2026, 1, 15), dt.date(2026, 1, 22)]
    assert one(spark, dates.date_from_key("k"), 10958, "k int") == dt.date(2024, 1, 1)
    assert one(spark, dates.month_index("d"), dt.date(2024, 1, 31), ddl) == 288
    ts = dt.datetime(2026, 3, 8, 23, 30, tzinfo=dt.timezone.utc)
    assert one(spark, dates.utc_date("t"), ts, "t timestamp") == dt.date(2026, 3, 8)
    assert one(spark, dates.parse_iso_utc("x"), "2026-01-01T05:00:00") == dt.datetime(2026, 1, 1, 5, 0)


def test_html_whole_code_points(spark):
    # an emoji outside the Basic Multilingual Plane is one reference, not two halves
    assert one(spark, html.escape_html(F.col("x")), "a\U0001F600<") == "a&#128512;&lt;"
    assert one(spark, html.escape_html(F.col("x")), None) == ""


def test_html_of_printable_text_is_not_taken_apart(spark):
    texts = ["", "a&b", "&lt;", "<a href=\"x\">'&amp;'</a>", "plain", "line\n", "é & <"]
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", html.escape_html(F.col("x")).alias("html")).collect()
    names = {"&": "&amp;", '"': "&quot;", "'": "&apos;", "<": "&lt;", ">": "&gt;"}
    assert {r.x: r.html for r in rows} == {t: "".join(names.get(c, c if " " <= c <= "~" else f"&#{ord(c)};") for c in t) for t in texts}


def test_append_feeds(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.5)], "k int, b double")
    rows = sorted(map(tuple, append_feeds(a, b).collect()), key=str)
    assert rows == [(1, "x", None), (2, None, 3.5)]


def test_nearest_equals_full_comparison():
    rng = random.Random(4)
    for _ in range(300):
        letters = rng.choice(["A0", "AB-0", "AB-0é\U0001F600"])
        words = distance.sorted_words("".join(rng.choices(letters, k=rng.randint(0, 7))) for _ in range(rng.randint(0, 40)))
        word = "".join(rng.choices(letters + "X", k=rng.randint(0, 9))) + rng.choice(["", "X", "A"]) * rng.randint(0, 30)
        k = rng.randint(1, 9)
        ranked = sorted(words, key=lambda w: (distance.osa(word, w), w))[:k]
        assert distance.Candidates(words).nearest(word, k) == [(i, w, distance.osa(word, w)) for i, w in enumerate(ranked, 1)]


def test_search_looks_only_at_near_words():
    candidates = distance.Candidates([f"AB-{i:07d}" for i in range(50_000)])
    found, far, seen = candidates.within("AB-001234", 1)
    assert len(found) == 41 and set(far) == {1} and seen < 1000


def test_words_looked_up_together_find_what_each_finds_alone():
    rng = random.Random(5)
    words = distance.sorted_words("".join(rng.choices("AB-01", k=rng.randint(3, 8))) for _ in range(400))
    asked = ["".join(rng.choices("AB-01X", k=rng.randint(0, 9))) + rng.choice(["", "", "X" * 40]) for _ in range(300)]
    ranked = [sorted((distance.osa(word, w), w) for w in words)[:8] for word in asked]
    assert distance.Candidates(words).nearest_each(asked, 8) == [[(i, w, d) for i, (d, w) in enumerate(best, 1)] for best in ranked]
