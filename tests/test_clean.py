"""Value cleaners on small made-up rows, including odd values."""

import datetime

import pytest
from pyspark.sql import functions as F

from recordflow.functions import clean as C
from recordflow.functions.text import strip


def run(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_city(spark):
    got = run(spark, C.clean_city, ["  bangalore ", "BENGALURU", "Delhi  NCR", "navi  mumbai",
                                    "   ", None, "new delhi", "gurgaon", "o'hare-x"])
    assert got == ["Bengaluru", "Bengaluru", "Delhi", "Navi  Mumbai", None, None, "Delhi",
                   "Gurugram", "O'Hare-X"]


def test_clean_name_examples(spark):
    got = run(spark, C.clean_name, ["o'neil d'souza", "a.k. rao", "McKAY 3rd", "  ", None,
                                    "élodie  MARTIN", "अमित kumar"])
    assert got == ["O'Neil D'Souza", "A.K. Rao", "Mckay 3Rd", None, None, "Élodie Martin",
                   "अमित Kumar"]


def test_clean_phone_examples(spark):
    got = run(spark, C.clean_phone, ["+91 91000-00001", "09100000001", "9100000001",
                                     "00919100000001", "19100000001", "12345", "N/A", None])
    assert got == ["9100000001"] * 3 + [None] * 5


def test_clean_email_and_status(spark):
    assert run(spark, C.clean_email, ["  A@B.COM ", "", None, "x@@y"]) == [
        "a@b.com", None, None, "x@@y"]
    assert run(spark, C.clean_status, [" Paused ", "   ", None, "ACTIVE"]) == [
        "paused", "", None, "active"]


def test_clean_skills(spark):
    got = run(spark, C.clean_skills, ["B, a,,b ", None, "", " , "])
    assert got == [["a", "b"], [], [], []]


# Unicode whitespace plus U+001C..U+001F, as the cleaners strip them.
STRIPPED = " \t\n\u00a0\u2003\u3000\x1c\x1f"


def skills_by_piece(text):
    """The rule stated piece by piece, in plain Python."""
    if text is None:
        return []
    pieces = (p.strip(STRIPPED).lower() for p in text.split(","))
    return sorted({p for p in pieces if p})


def test_clean_skills_equals_piecewise_rule(spark):
    import random
    rng = random.Random(11)
    alphabet = ["a", "B", "É", "ж", "Σ", "c++", "-", ".", ","] + list(STRIPPED)
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(12)))
              for _ in range(400)] + [None, ",,,", " \u00a0,\x1c "]
    got = run(spark, C.clean_skills, values)
    assert got == [skills_by_piece(v) for v in values]


def test_clean_dates(spark):
    got = run(spark, C.clean_dates, ["5-3-2021", "2021-3-5", "03/05/2021", "5 mar 2021",
                                     "5  March 2021", "13/05/2021", "31-02-2021", "5-3-21",
                                     "yesterday", None])
    d = datetime.date(2021, 3, 5)
    assert got == [d, d, d, d, d, None, None, None, None, None]


def test_unify_salary(spark):
    got = run(spark, C.unify_salary, ["267500", "100", "101", "-5", "12.5", "1,200,000",
                                      "nan", "", None, "1e6"])
    assert [tuple(r) for r in got] == [
        (2.67, "raw_rupees"), (100.0, "lpa"), (0.0, "raw_rupees"), (-5.0, "lpa"),
        (12.5, "lpa"), (None, "unparseable"), (None, "unparseable"), (None, None),
        (None, None), (10.0, "raw_rupees")]


def test_unify_rate(spark):
    got = run(spark, C.unify_rate, ["500 / HR", "44k/month", "44 k/month", "44000/month",
                                    "", None, "12.5/hr"])
    assert [tuple(r) for r in got] == [
        (500.0, "per_hour"), (250.0, "per_month_k"), (None, "unparseable"),
        (None, "unparseable"), (None, None), (None, None), (12.5, "per_hour")]


def test_clean_boolean(spark):
    got = run(spark, C.clean_boolean, ["Y", " yes", "TRUE", "n", "No", "false", "1", "0",
                                       "maybe", "", None])
    assert got == [True] * 3 + [False] * 3 + [None] * 5


@pytest.mark.parametrize("fn", [C.clean_city, C.clean_name, C.clean_email, C.clean_phone])
def test_idempotent(spark, fn):
    values = ["  navi  mumbai ", "O'NEIL", "+91 98765 43210", " X@Y.com", None, "   "]
    once = run(spark, fn, values)
    twice = run(spark, fn, once)
    assert once == twice


def test_title_equals_title_casing_each_letter_run(spark):
    import random

    from recordflow.functions import text as TX
    rng = random.Random(5)
    # Letters with special case mappings, marks, astral letters and controls.
    alphabet = list("aBcZ '-.3\t") + ["Σ", "ς", "İ", "ı", "ß", "ǅ", "Ǆ", "ﬁ", "É", "ж", "ʼ",
                                       "𝔄", "😀", "न", "ि", "\u0000", "ŉ", "ΐ"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(10)))
              for _ in range(3000)] + ["o'neil d'souza", "a.k. rao", "McKAY 3rd", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(TX.title(F.col("v")).alias("a"),
                     TX._title_by_runs(F.col("v")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]


def test_strip_removes_all_kinds_of_whitespace(spark):
    """At both ends, what Python's ``str.strip`` removes; inside a text it stays."""
    signs = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    rows = spark.createDataFrame([(f"{s}{s}a{s}b{s}",) for s in signs], "text string")
    found = rows.select("text", strip(F.col("text")).alias("bare")).collect()
    assert [r["text"] for r in found if r["bare"] != r["text"].strip()] == []
