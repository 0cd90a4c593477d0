"""Published figures that differ between two runs.

Corrected exports move figures that partners have already seen.  This lists
each one with its value before and after.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions import round_half_away

# Key columns of the gold tables.
GOLD_KEYS = {
    "gold_mrr_monthly": ["month", "partner_id"],
    "gold_churn_by_segment": ["segment", "plan_type"],
    "gold_ltv_by_channel": ["acquisition_channel"],
    "gold_email_churn_correlation": ["open_rate_quartile"],
}
# Subscribers with equal open rates may change quartile between runs over the
# same rows, and their churn with them.
UNSTABLE = {"gold_email_churn_correlation": ["churned_count", "churn_rate_pct"]}
NUMBERS = ("int", "bigint", "double")


def figures(df: DataFrame, keys: list[str], left_out: list[str]) -> DataFrame:
    """``key_1``, ``key_2``, ``measure`` and ``value`` (3 decimals) of every
    number in a table with at most two key columns."""
    names = [name for name, kind in df.dtypes if kind in NUMBERS and name not in keys and name not in left_out]
    values = F.array(*[F.struct(F.lit(n).alias("measure"), round_half_away(F.col(n).cast("double"), 3).alias("value")) for n in names])
    first, second = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    return df.select(first.alias("key_1"), second.alias("key_2"), F.inline(values))


def changed_figures(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``key_1``, ``key_2``, ``measure``, ``before`` and
    ``after`` of every figure whose value differs between two runs.

    ``before`` and ``after`` hold gold tables by name.  A figure that one of the
    runs doesn't have is NULL there; NULL equals NULL.
    """
    sides = []
    for name, keys in GOLD_KEYS.items():
        for side, tables in (("before", before), ("after", after)):
            found = figures(tables[name], keys, UNSTABLE.get(name, []))
            sides.append(found.select(F.lit(name).alias("table_name"), "*", F.lit(side).alias("side")))
    grouped = reduce(DataFrame.unionByName, sides).groupBy("table_name", "key_1", "key_2", "measure")
    both = grouped.agg(*[F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("before", "after")])
    return both.where(~F.col("before").eqNullSafe(F.col("after")))
