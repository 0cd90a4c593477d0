"""Current state of each subscriber from repeated exports.

A subscriber can be exported several times (a lead before conversion, an
active subscriber before churn).  The state with the greatest
``updated_at`` wins.  Taking the latest state is a commutative, idempotent
merge, so the same table results whatever the arrival order, however the
rows are split into batches and however often a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.operators.silver import SILVER_CTES, SUBSCRIBER_COLUMNS, clean_subscribers

CURRENT_COLUMNS = SUBSCRIBER_COLUMNS + ["updated_at"]


def parse_utc_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text read as a UTC instant (NULL if malformed)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.trim(col), F.lit("Z")).try_cast("timestamp")


def subscriber_states(raw: DataFrame) -> DataFrame:
    """Subscriber export rows typed by the silver rules, plus ``updated_at``."""
    return clean_subscribers(
        raw, extra=[parse_utc_timestamp("updated_at").alias("updated_at")]
    ).select(*CURRENT_COLUMNS)


def latest_state(
    states: DataFrame, key: str = "subscriber_id", order: str = "updated_at", tie: str | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (then the
    greatest ``tie`` column, when given).

    ``max_by`` is an ordinary aggregate, so Spark combines it map-side
    before the shuffle and a key with many states costs one row per task.
    """
    cols = [c for c in states.columns if c not in (key, tie)]
    rank = F.struct(F.col(order), F.col(tie)) if tie else F.col(order)
    picked = states.groupBy(key).agg(F.max_by(F.struct(*cols), rank).alias("_s"))
    return picked.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def current_subscribers(raw: DataFrame) -> DataFrame:
    """The same rows as ``subscriber_upsert``, for reports that need a few columns.

    Each column is picked on its own, so Spark neither reads nor shuffles the
    ones that a report leaves out.  Rows of one subscriber and ``updated_at``
    are copies, so the columns of a row stay together.
    """
    states = subscriber_states(raw)
    rest = [c for c in states.columns if c != "subscriber_id"]
    return states.groupBy("subscriber_id").agg(*[F.max_by(c, "updated_at").alias(c) for c in rest])


def subscriber_upsert(raw: DataFrame) -> DataFrame:
    """Current state per subscriber_id from subscriber export rows."""
    return latest_state(subscriber_states(raw))


def merge_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert typed ``incoming`` states into a ``current`` table; replaying
    a batch or receiving an older state changes nothing.  At an equal
    ``updated_at`` the incoming row wins, so re-typing the same exports
    replaces what an earlier run stored."""
    stored = current.select(*CURRENT_COLUMNS, F.lit(0).alias("_source"))
    arriving = incoming.select(*CURRENT_COLUMNS, F.lit(1).alias("_source"))
    return latest_state(stored.unionByName(arriving), tie="_source")




SUBSCRIBER_UPSERT_SQL = SILVER_CTES + "\nSELECT * FROM current_subscribers"
