"""Sessionization of order activity from feed rows that may arrive out of order.

A late row can merge two sessions, so no session is ever final. The job aggregates each order's
activity into *slots*: time buckets as wide as the session gap, so that no slot spans two sessions.
Each micro-batch appends its slots and recomputes sessions for the affected orders only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.functions.dates import MICROS_PER_MINUTE, floor_divide
from linewright.functions.logic import null_as_false
from linewright.functions.text import normal_id
from linewright.schema import KEY
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Release, Snapshot
from linewright.streaming.runner import StreamJob

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_SLOT_KEY = ("order_id", "slot")
_ACTIVITY_TABLE = KeyedTable("order_activity", (*_SLOT_KEY, KEY))
_SESSIONS_TABLE = KeyedTable("order_sessions", ("order_id", "session_start"))


def order_sessions(feed: DataFrame) -> StreamJob:
    """Incrementally update each order's sessions. Rows without an order ID are ignored."""
    rows = feed.select(normal_id(col("order_id")).alias("order_id"), KEY, "changed_at")
    return StreamJob(
        "order_sessions", rows.where(col("order_id") != ""), _update_sessions
    )


def read_current_sessions(snapshot: Snapshot) -> DataFrame:
    """Read the sessions of all orders. `is_first` marks each order's first session."""
    return snapshot.read(_SESSIONS_TABLE.name)


def _update_sessions(release: Release, rows: DataFrame) -> None:
    event_micros = unix_micros("changed_at")
    slot = floor_divide(event_micros, SESSION_GAP_MICROS).alias("slot")
    slots = pin(
        rows.groupBy("order_id", slot, KEY).agg(
            count("*").alias("rows"),
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
        )
    )
    activity_slice = _ACTIVITY_TABLE.excerpt(release, slots, ["order_id"])
    activity_slice.add(slots)
    sessions = pin(_sessionize(activity_slice.matching.unionByName(slots)))
    _SESSIONS_TABLE.excerpt(release, sessions, ["order_id"]).replace(sessions)


def _sessionize(activity: DataFrame) -> DataFrame:
    """Merge each order's activity slots into sessions.

    The window runs over one row per slot, so even a hot order contributes at most 48 rows a day.
    """
    order_window = Window.partitionBy("order_id").orderBy("slot")
    continues_session = null_as_false(
        col("first") - lag("last").over(order_window) <= SESSION_GAP_MICROS
    )
    session_by_slot = (
        activity.groupBy(*_SLOT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", when(~continues_session, col("first")))
        .select(
            *_SLOT_KEY,
            F.max("opens").over(order_window).alias("start"),
            (count("opens").over(order_window) == 1).alias("is_first"),
        )
    )
    return (
        Lookup(session_by_slot, _SLOT_KEY)
        .join(activity)
        .groupBy("order_id", timestamp_micros("start").alias("session_start"))
        .agg(
            timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("rows").alias("feed_rows"),
            count_distinct(KEY).alias("line_items"),
            bool_or("is_first").alias("is_first"),
        )
    )
