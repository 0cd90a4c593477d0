"""Lenient parsing and rounding rules, in Spark and in their SQL form."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from subflow.functions import parse_date, parse_flag, parse_number, round_half_away
from subflow.functions.sql import sql_date, sql_flag, sql_number, sql_round
from tests.helpers import text_frame

# Made-up texts for the test, clean and deliberately malformed.
DATES = [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024/1/5", dt.date(2024, 1, 5)),
    (" 2024-01-05 ", dt.date(2024, 1, 5)),
    ("2024-01-05 10:00:00", dt.date(2024, 1, 5)),
    ("2024-01-05T10:00", dt.date(2024, 1, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-30", None),
    ("2024-13-01", None),
    ("05/01/2024", None),
    ("20240105", None),
    ("2024-01/05", None),
    ("2024-01-05 junk", None),
    ("2024", None),
    ("n/a", None),
    ("", None),
    (None, None),
]
NUMBERS = [
    ("11.9", 11.9), (" 11.9 ", 11.9), ("15", 15.0), ("-11.9", -11.9), ("+5", 5.0),
    ("1e3", 1000.0), ("0.00000001", 1e-08), ("11,9", None), ("EUR 11.9", None),
    ("abc", None), ("", None), ("1.", None), (".5", None), (None, None),
]
FLAGS = [
    ("True", True), ("TRUE", True), ("true", True), ("False", False), ("FALSE", False),
    ("0", False), ("1", False), ("yes", False), (" True", False), ("", False), (None, None),
]


@pytest.mark.parametrize("rule,sql_rule,cases", [
    (parse_date, sql_date, DATES),
    (parse_number, sql_number, NUMBERS),
    (parse_flag, sql_flag, FLAGS),
])
def test_rules_in_spark_and_sql(spark, rule, sql_rule, cases):
    df = text_frame(spark, ["v"], [(v,) for v, _ in cases])
    got = [r[0] for r in df.select(rule("v")).collect()]
    assert got == [want for _, want in cases]
    con = duckdb.connect()
    for text, want in cases:
        value = con.execute(f"SELECT {sql_rule('v')} FROM (SELECT CAST(? AS VARCHAR) AS v)", [text]).fetchall()[0][0]
        assert value == want, (text, value, want)


def test_round_half_away_from_zero(spark):
    cases = [(2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13), (-0.125, 2, -0.13), (1.005, 2, 1.0), (28.425, 2, 28.43)]
    df = spark.createDataFrame([(x,) for x, _, _ in cases], "x double")
    got = [df.select(round_half_away(F.col("x"), n)).collect()[i][0] for i, (_, n, _) in enumerate(cases)]
    assert got == [want for _, _, want in cases]
    con = duckdb.connect()
    for x, n, want in cases:
        assert con.execute(f"SELECT {sql_round('CAST(? AS DOUBLE)', n)}", [x]).fetchall()[0][0] == want
