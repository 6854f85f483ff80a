"""Column expressions: exact rounding against Python's decimal arithmetic, and date parsing."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shopwise.functions import half_even_ratio, parse_dmy_date, rounded_ratio


def _pairs():
    rng = random.Random(7)
    pairs = [(1, 200), (201, 200), (-201, 200), (5, 0), (0, 7), (None, 3), (3, None), (1, 3), (2, 3),
             (-1, 3), (10 ** 15 + 5, 10 ** 13), (999_999_999_999, 7), (-7, -2), (7, -2), (1, 8), (3, 8)]
    for _ in range(3000):
        d = rng.choice([rng.randint(1, 50), rng.randint(1, 10 ** 6), rng.randint(-500, -1)])
        pairs.append((rng.randint(-10 ** 9, 10 ** 9), d))
    for d in (2, 4, 8, 16, 200, 400):
        for n in range(-40, 41):
            pairs.append((n, d))
    return pairs


def _expected(n, d, places, times, mode):
    if n is None or d is None or d == 0:
        return None
    q = Decimal(n * times) / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=mode))


def test_rounding_matches_decimal(spark):
    df = spark.createDataFrame(_pairs(), "n BIGINT, d BIGINT")
    cols = [rounded_ratio("n", "d", 2).alias("r2"), rounded_ratio("n", "d", 4).alias("r4"),
            rounded_ratio("n", "d", 2, times=100).alias("p2"), rounded_ratio("n", "d", 0).alias("r0"),
            half_even_ratio("n", "d", 0).alias("e0"), half_even_ratio("n", "d", 2).alias("e2")]
    for row in df.select("n", "d", *cols).collect():
        n, d = row["n"], row["d"]
        assert row["r2"] == _expected(n, d, 2, 1, ROUND_HALF_UP), row
        assert row["r4"] == _expected(n, d, 4, 1, ROUND_HALF_UP), row
        assert row["p2"] == _expected(n, d, 2, 100, ROUND_HALF_UP), row
        assert row["r0"] == _expected(n, d, 0, 1, ROUND_HALF_UP), row
        assert row["e0"] == _expected(n, d, 0, 1, ROUND_HALF_EVEN), row
        assert row["e2"] == _expected(n, d, 2, 1, ROUND_HALF_EVEN), row


def test_parse_dmy_dates(spark):
    cases = {"15/6/20": dt.date(2020, 6, 15), "01/02/69": dt.date(2069, 2, 1), "1/2/70": dt.date(1970, 2, 1),
             "29/2/20": dt.date(2020, 2, 29), "29/2/19": None, "31/4/20": None, "1/13/20": None,
             "2020-06-15": None, "15/6/2020": None, " 15/6/20": None, "": None, None: None, "0/1/20": None}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r["t"]: r["d"] for r in df.select("t", parse_dmy_date(F.col("t")).alias("d")).collect()}
    assert got == cases
