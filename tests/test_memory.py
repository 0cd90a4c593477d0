"""Large groupings: rows are shuffled once and no task holds all that it read."""

import os
import tempfile

from subflow.functions import parse_date
from subflow.operators import quality
from subflow.sources import RAW_TABLES
from tests.helpers import text_frame


def test_keys_are_shuffled_once(spark):
    raw = text_frame(spark, ["event_id", "x"], [("a", "1"), ("a", "1"), ("b", None), ("b", ""), (None, "1"), (None, "1"), (None, "2"), ("", "1")])
    report = quality.key_health(raw, "email_events_raw", "event_id")
    assert tuple(report.first()) == ("email_events_raw", 8, 3, 2, 2, 1)
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_dates_of_ten_characters(spark):
    """The texts are made up to look like plain dates."""
    texts = ["2024-02-29", "2023-02-29", "2024-01-1T", "2024-01-1 ", "2024-01-1\t", " 024-01-01", "2024-1 -01", "2024-01- 1", "2024-01-T1", "+024-01-01"]
    rows = text_frame(spark, ["t"], [(t,) for t in texts]).select("t", parse_date("t").cast("string").alias("d")).collect()
    assert {r.t: r.d for r in rows if r.d} == {"2024-02-29": "2024-02-29", "2024-01-1 ": "2024-01-01"}
