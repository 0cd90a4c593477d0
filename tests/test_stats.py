"""Exact medians against Python's."""

import random
import statistics
from decimal import Decimal

from subflow.operators.stats import exact_median


def test_medians_of_groups(spark):
    rng = random.Random(4)
    rows = [(g, None if rng.random() < 0.1 else Decimal(int(rng.paretovariate(s) * 100)) / 100)
            for g, s, n in (("a", 0.3, 3_001), ("b", 2, 3_000), (None, 1, 500), ("one", 1, 1), ("same", 99, 50)) for _ in range(n)]
    rows += [("none", None)] * 3 + [("even", Decimal(1)), ("even", Decimal(4))]
    df = spark.createDataFrame(rows, "g string, v decimal(28,10)")
    found = {r.g: float(r.m) for r in exact_median(df, ["g"], "v", "m").collect()}
    groups = {g: [v for h, v in rows if h == g and v is not None] for g, _ in rows}
    assert found == {g: float(statistics.median(own)) for g, own in groups.items() if own}
