"""Every past state of a subscriber with the period in which it held.

All exported states are kept, also those that repeat the state before them: a
late older state can come between two equal ones and part them.  The periods
are laid out from the kept states, so they depend neither on the order of
arrival nor on how the rows are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.operators.current import CURRENT_COLUMNS
from subflow.operators.silver import SILVER_CTES, SUBSCRIBER_COLUMNS


def merge_history(states: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """All states of both frames, one per subscriber and ``updated_at``."""
    known = incoming if states is None else states.unionByName(incoming)
    return known.select(*CURRENT_COLUMNS).dropDuplicates(["subscriber_id", "updated_at"])


def validity_periods(states: DataFrame) -> DataFrame:
    """One row per change of state, valid until the next one."""
    in_time = Window.partitionBy("subscriber_id").orderBy("updated_at")
    state = F.struct(*SUBSCRIBER_COLUMNS)
    changed = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("_same"))
    until = F.lead("updated_at").over(in_time)
    return changed.select(
        *SUBSCRIBER_COLUMNS, F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


_SAME_SQL = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in SUBSCRIBER_COLUMNS)
SUBSCRIBER_HISTORY_SQL = SILVER_CTES + f"""
, states AS (SELECT DISTINCT * FROM subscriber_states)
, marked AS (SELECT *, {_SAME_SQL} AS same FROM states WINDOW w AS (PARTITION BY subscriber_id ORDER BY updated_at))
SELECT {', '.join(SUBSCRIBER_COLUMNS)}, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  lead(updated_at) OVER w IS NULL AS is_current
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY subscriber_id ORDER BY updated_at)"""
