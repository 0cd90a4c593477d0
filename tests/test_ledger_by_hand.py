"""Payment ledger, retry queue, recognised revenue and e-mail frequency on a few
made-up rows, worked out by hand."""

from datetime import date

import pytest

from subflow.operators import ledger
from subflow.operators.silver import REQUIRED_RAW_COLUMNS
from tests.helpers import text_frame
from tests.test_reports_by_hand import states

COLUMNS = REQUIRED_RAW_COLUMNS["transactions_raw"]


def payment(id, day="2024-01-31", amount="10", status="success", subscriber="a", plan="monthly", retry="False"):
    return id, subscriber, "P1", day, amount, status, "card", plan, retry


def by_id(df, *columns):
    return {r.transaction_id: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("text, day", [
    (" 31/01/2024 ", date(2024, 1, 31)), ("20240131", date(2024, 1, 31)), ("2024/1/31", date(2024, 1, 31)),
    ("20240131 08:15:00", date(2024, 1, 31)), ("01/31/2024", None), ("202401311", None), ("1/2/2024", None), ("n/a", None), ("", None), (None, None),
])
def test_dates_in_other_forms(spark, text, day):
    assert text_frame(spark, ["d"], [(text,)]).select(ledger.repair_date("d")).first()[0] == day


@pytest.mark.parametrize("text, amount", [
    ("EUR 11.9", 11.9), ("EUR11,9", 11.9), (" -11,90 ", -11.9), ("1.234,5", None), ("USD 5", None), ("EUR", None), (None, None),
])
def test_amounts_in_other_forms(spark, text, amount):
    assert text_frame(spark, ["a"], [(text,)]).select(ledger.repair_amount("a")).first()[0] == amount


def test_ledger_settles_or_names_the_issue(spark):
    raw = text_frame(spark, COLUMNS, [
        payment("pending first", status="pending", amount="9"), payment("pending first"), payment("pending first", status=None, day=None),
        payment("same twice", amount="EUR 10,0", status=" SUCCESS", day="31/01/2024", retry="no"), payment("same twice"),
        payment("two outcomes"), payment("two outcomes", status="failed"),
        payment("still pending", status="pending"), payment("still pending", status=""),
        payment("no day", day="n/a", amount="abc"), payment("no amount", amount="abc", status=None), payment("no status", status=" "),
    ])
    rows = ledger.payment_ledger(raw)
    assert by_id(rows, "amount", "status", "is_retry", "issue") == {
        "pending first": (10.0, "success", False, None), "same twice": (10.0, "success", False, None),
        "two outcomes": (None, None, None, "conflict"), "still pending": (10.0, "pending", False, None),
        "no day": (None, "success", False, "date"), "no amount": (None, None, False, "amount"), "no status": (10.0, None, False, "status"),
    }
    quarantine = ledger.quarantined(raw, rows)
    assert quarantine.columns == [*COLUMNS, "issue"]
    assert sorted(r.transaction_id for r in quarantine.collect()) == ["no amount", "no day", "no status", "two outcomes", "two outcomes"]


def test_retry_delays_double_from_the_last_payment_on(spark):
    raw = text_frame(spark, COLUMNS, [
        payment("1", "2024-11-01", status="failed"), payment("2", "2024-12-01"), payment("3", "2024-12-01", status="failed"),
        payment("4", "2024-12-30", "12", "failed"), payment("5", "2024-12-30", "13", "failed"), payment("6", "2025-01-01", status="failed"),
        *[payment(f"b{day}", f"2024-12-{day}", status="failed", subscriber="b") for day in range(10, 18)],
        payment("free", "2024-12-20", "0", subscriber="b"), payment("c", "2024-12-01", status="failed", subscriber="c"),
        payment("d", "2024-12-31", status="failed", subscriber="d"),
    ])
    people = states(spark, *({"subscriber_id": s} for s in "abc"), {"subscriber_id": "d", "churn_date": date(2024, 12, 31)})
    found = ledger.payment_retry_queue(ledger.payment_ledger(raw), people).orderBy("subscriber_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (2, date(2024, 12, 30), date(2024, 12, 30), 13.0, date(2025, 1, 5)),
        (8, date(2024, 12, 10), date(2024, 12, 17), 10.0, date(2025, 2, 3)),
        (1, date(2024, 12, 1), date(2024, 12, 1), 10.0, date(2025, 1, 1)),
    ]


def test_revenue_is_earned_over_the_days_it_pays_for(spark):
    plans = spark.createDataFrame([("monthly", 30)], "plan_type string, billing_days int")
    raw = text_frame(spark, COLUMNS, [
        payment("1", "2024-01-31", "0.15"), payment("2", "2024-03-01", "-0.15", "refunded"), payment("3", "2024-03-01", "9", "failed"),
    ])
    found = ledger.revenue_recognition_monthly(ledger.payment_ledger(raw), plans).orderBy("month").collect()
    # One day of 30 earns half a cent, which counts as one; the payment ends on 29 February.
    assert [tuple(r) for r in found] == [
        (date(2024, 1, 1), "P1", 0.15, 0.01, 0.14), (date(2024, 2, 1), "P1", 0.0, 0.14, 0.0), (date(2024, 3, 1), "P1", -0.15, -0.15, 0.0),
    ]
    other = ledger.revenue_recognition_monthly(ledger.payment_ledger(text_frame(spark, COLUMNS, [payment("1", "2023-01-01", "365", plan=None)])), plans)
    assert [r.earned for r in other.orderBy("month").collect()] == [31.0, 28.0, 31.0, 30.0, 31.0, 30.0, 31.0, 31.0, 30.0, 31.0, 30.0, 31.0]
