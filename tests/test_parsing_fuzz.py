"""Random near-miss texts: the Spark rules and their SQL form agree."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from subflow.functions import parse_date, parse_flag, parse_number
from subflow.functions.sql import sql_date, sql_flag, sql_number
from tests.helpers import text_frame

# Fragments of made-up texts, combined at random by the test.
DATE_PIECES = st.sampled_from(["2024", "1999", "0202", "-", "/", "1", "01", "12", "13", "29", "30", "31",
                               " ", "T", "10:00", ":30", ".5", "x", "Z"])
NUMBER_PIECES = st.sampled_from(["1", "0", "11", ".", ",", "9", "-", "+", "e", "E", "5", " ", "EUR", "x"])
FLAG_TEXTS = st.sampled_from(["True", "true", "TRUE", "tRuE", "False", "1", "0", "yes", " True", "True ", ""])


def texts(pieces):
    return st.lists(pieces, min_size=0, max_size=7).map("".join)


def agree(spark, rule, sql_rule, values):
    df = text_frame(spark, ["v"], [(v,) for v in values])
    got = [r[0] for r in df.select(rule("v")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    want = [r[0] for r in con.execute(f"SELECT {sql_rule('v')} FROM t ORDER BY i").fetchall()]
    assert got == want, [(v, g, w) for v, g, w in zip(values, got, want) if g != w][:5]


@settings(max_examples=5, deadline=None)
@given(st.lists(texts(DATE_PIECES), min_size=50, max_size=50))
def test_dates_agree(spark, values):
    agree(spark, parse_date, sql_date, values)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts(NUMBER_PIECES), min_size=50, max_size=50))
def test_numbers_agree(spark, values):
    agree(spark, parse_number, sql_number, values)


@settings(max_examples=3, deadline=None)
@given(st.lists(FLAG_TEXTS, min_size=20, max_size=20))
def test_flags_agree(spark, values):
    agree(spark, parse_flag, sql_flag, values)
