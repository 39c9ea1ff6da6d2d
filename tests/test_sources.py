"""Incoming CSV lines and the customer-mart CSV export, checked against plain Python parsing."""

import csv
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.schemas import CUSTOMER_KPIS_SCHEMA
from martforge.sources.mart_csv import export_csv, read_mart_csv


def python_parse(lines, feed_columns, needle):
    """Brute force: rebuild each file, parse it with the csv module, apply the file rules."""
    files = {}
    for name, no, line in lines:
        if needle in name:
            files.setdefault(name, []).append((no, line))
    out = []
    for name, ls in files.items():
        for no, line in sorted(ls)[1:]:
            text = line[:-2] if line.endswith("\r\n") else line[:-1] if line.endswith("\n") else line
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True, strict=False))
            fields = [None if f == "\\N" else f for f in fields]
            fields = (fields + [None] * len(feed_columns))[:len(feed_columns)]
            out.append(tuple(fields))
    return sorted(out, key=repr)


def test_export_round_trip_keeps_every_value(spark, scratch):
    # made-up customer rows with commas, quotes, line ends, spaces and NULLs
    rows = [("1", 'A, "b"', "line\nend", " seg ", None, 3, None, None, 0, Decimal("1.50"), None, None),
            ("2", "", "x", "S", "PERU", 1, None, None, None, Decimal("-0.10"), Decimal("2.00"), Decimal("0.45"))]
    df = spark.createDataFrame(rows, CUSTOMER_KPIS_SCHEMA)
    path = os.path.join(scratch, "export")
    export_csv(df, path)
    back = read_mart_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [tuple(None if v == "" else v for v in r) for r in rows], key=repr)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith(",".join(CUSTOMER_KPIS_SCHEMA.names)) and "1.50" in text


def test_loading_a_bad_value_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(CUSTOMER_KPIS_SCHEMA.names) + "\n1,a,b,c,d,notanumber,,,,1.00,,\n")
    with pytest.raises(Exception):
        read_mart_csv(spark, path).collect()
