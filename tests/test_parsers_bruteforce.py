"""The parsers agree with a plain Python statement of the same rules on generated strings."""

import datetime
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from martforge.functions import parse_day, parse_percent, parse_price, parse_quantity

PIECES = ["", " ", "  ", "0", "1", "5", "9", "12", "2024", "-", "+", ".", ",", "%", "x", "\t", "\n",
          "00", "999", "1000", "T", ":", "/", "e", "$"]


def generated(seed, n=400):
    rng = random.Random(seed)
    values = [None]
    for _ in range(n):
        values.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6))))
    for _ in range(n // 2):
        y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
        sep = rng.choice(["", " ", "T", "x", " 10:00", "\t"])
        values.append(rng.choice([" ", ""]) + f"{y:04d}-{m}-{d}" + sep)
        values.append(f"{rng.choice(['-', '', '+'])}{rng.randint(0, 99999)}.{rng.randint(0, 9999)}")
    return values


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in df.select("i", fn(F.col("s"))).orderBy("i").collect()]


def strip_spaces(s):
    return s.strip(" ")


def py_percent(s):
    if s is None:
        return Decimal("0.00")
    t = strip_spaces(s).replace("%", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return Decimal("0.00")
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) <= Decimal("999.99") else Decimal("0.00")


def py_quantity(s):
    if s is None:
        return 0
    t = strip_spaces(s)
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", t)
    if not m:
        return 0
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else 0


def py_price(s):
    if s is None:
        return Decimal("0.00")
    t = strip_spaces(s)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return Decimal("0.00")
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")
    return v if abs(v) < Decimal("100000000") else Decimal("0.00")


def py_day(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?", strip_spaces(s), re.S)
    if not m or int(m.group(1)) < 1:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_percent(spark):
    values = generated(1)
    assert spark_values(spark, values, parse_percent) == [py_percent(v) for v in values]


def test_quantity(spark):
    values = generated(2)
    assert spark_values(spark, values, parse_quantity) == [py_quantity(v) for v in values]


def test_price(spark):
    values = generated(3)
    assert spark_values(spark, values, parse_price) == [py_price(v) for v in values]


def test_day(spark):
    values = generated(4)
    assert spark_values(spark, values, parse_day) == [py_day(v) for v in values]
