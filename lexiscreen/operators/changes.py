"""The name change feed: latest names, validity intervals, re-sent events and merges.

Events are ordered by ``(changed_at, change_id)`` whatever their arrival order.
The merge treats the start state as a change at the beginning of time and
keeps, per key, the latest delete and, per key and field, the latest set. That
summary is a max over events, so batches can be applied in any order and a
re-applied batch changes nothing, which is what the streaming upsert relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.sources import records as R

ORDER_TYPE = "struct<changed_at:timestamp,change_id:bigint>"


def _order(changed_at: Column, change_id: Column) -> Column:
    return F.struct(changed_at.alias("changed_at"), change_id.alias("change_id"))


def current_records(records: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One current record per non-empty key: the row with the greatest (landed_at, src_file, line_no)."""
    src = records.filter(F.col("rec_key") != "")
    return src.groupBy("rec_key").agg(
        F.max_by(
            F.struct("first_name", "last_name", "src_file", "line_no"),
            F.struct("landed_at", "src_file", "line_no"),
        ).alias("w"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select(
        "rec_key",
        F.col("w.first_name").alias("first_name"),
        F.col("w.last_name").alias("last_name"),
        F.col("w.src_file").alias("src_file"),
        F.col("w.line_no").alias("line_no"),
        "n_lines",
    )


def latest_name_changes(changes: DataFrame) -> DataFrame:
    """Latest 'U' event per (rec_key, field) by (changed_at, change_id)."""
    u = changes.filter(F.col("op") == "U")
    return u.groupBy("rec_key", "field").agg(
        F.max_by(F.struct("new_value", "changed_at", "change_id"), _order(F.col("changed_at"), F.col("change_id"))).alias("w")
    ).select("rec_key", "field", "w.new_value", "w.changed_at", "w.change_id")


def resent_change_events(changes: DataFrame) -> DataFrame:
    """Events repeating an earlier one's content under a new id, with the original id."""
    key = ["rec_key", "field", "op", "new_value", "changed_at"]
    # Grouping treats NULL as equal to NULL, as the comparison requires.
    firsts = changes.groupBy(*key).agg(F.min("change_id").alias("original_id"))
    joined = changes.join(firsts, [changes[c].eqNullSafe(firsts[c]) for c in key])
    return joined.filter(F.col("change_id") != F.col("original_id")).select(
        "change_id", "original_id", changes["landed_at"]
    )


def name_history_intervals(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Validity intervals of every name version per key and field.

    Per key, events run in (changed_at, change_id) order. A set opens a version
    when none is open or the open one differs (NULL equals NULL); it closes the
    open one at its time. A delete closes every open version of the key.

    The state before an event depends only on the event before it, so no
    window spans a whole key: events are ordered within (key, field, time
    bucket), and each bucket's first event looks up the last event of the
    previous bucket from a table of one row per bucket. A key holding a large
    share of the feed is thereby spread over as many tasks as it has buckets.
    """
    ev = changes.select("rec_key", "field", "op", "new_value", "changed_at", "change_id")
    fields = ev.filter(F.col("op") == "U").select("rec_key", "field").distinct()
    deletes = ev.filter(F.col("op") == "D").select("rec_key", "op", "changed_at", "change_id")
    # Every delete applies to each field of its key.
    per_field = ev.filter(F.col("op") == "U").unionByName(
        deletes.join(fields, "rec_key").select(
            "rec_key", "field", "op", F.lit(None).cast("string").alias("new_value"), "changed_at", "change_id"
        )
    ).withColumn("bucket", F.date_trunc(bucket, F.col("changed_at")))
    order = _order(F.col("changed_at"), F.col("change_id"))
    group = ["rec_key", "field", "bucket"]
    in_bucket = Window.partitionBy(*group).orderBy("changed_at", "change_id")
    across = Window.partitionBy("rec_key", "field").orderBy("bucket")

    # The previous event: inside the bucket, else the last one of the previous bucket.
    tails = per_field.groupBy(*group).agg(F.max_by(F.struct("op", "new_value"), order).alias("tail"))
    tails = tails.select(*group, F.lag("tail").over(across).alias("before"))
    local = per_field.select(
        "*",
        F.lag("op").over(in_bucket).alias("l_op"),
        F.lag("new_value").over(in_bucket).alias("l_val"),
        (F.row_number().over(in_bucket) == 1).alias("first_in_bucket"),
    ).join(tails, group)
    prev_op = F.when(F.col("first_in_bucket"), F.col("before.op")).otherwise(F.col("l_op"))
    prev_val = F.when(F.col("first_in_bucket"), F.col("before.new_value")).otherwise(F.col("l_val"))
    opens = (F.col("op") == "U") & (
        prev_op.isNull() | (prev_op == "D") | ~prev_val.eqNullSafe(F.col("new_value"))
    )
    closes = (F.col("op") == "D") & (prev_op == "U")
    marked = local.select(*group, "op", "new_value", "changed_at", "change_id", opens.alias("opens"), closes.alias("closes"))
    boundaries = marked.filter(F.col("opens") | F.coalesce(F.col("closes"), F.lit(False)))

    # The next boundary: inside the bucket, else the first one of a later bucket.
    heads = boundaries.groupBy(*group).agg(F.min(order).alias("head"))
    heads = heads.select(*group, F.lead("head.changed_at").over(across).alias("next_head"))
    nxt = boundaries.select(
        "*", F.lead("changed_at").over(in_bucket).alias("l_next")
    ).join(heads, group)
    return nxt.filter(F.col("opens")).select(
        "rec_key", "field", F.col("new_value").alias("value"), F.col("changed_at").alias("valid_from"),
        F.coalesce(F.col("l_next"), F.col("next_head")).alias("valid_to"),
    )


def summary_rows(start: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Each change as the (rec_key, d_at, first, last) row that ``summarize`` folds.

    ``start`` rows (rec_key, first_name, last_name) count as sets older than any event.
    """
    ev = changes.select(
        "rec_key",
        F.when(F.col("op") == "D", _order(F.col("changed_at"), F.col("change_id"))).alias("d_at"),
        F.when((F.col("op") == "U") & (F.col("field") == "first"), F.struct(_order(F.col("changed_at"), F.col("change_id")).alias("at"), F.coalesce(F.col("new_value"), F.lit("")).alias("v"))).alias("first"),
        F.when((F.col("op") == "U") & (F.col("field") == "last"), F.struct(_order(F.col("changed_at"), F.col("change_id")).alias("at"), F.coalesce(F.col("new_value"), F.lit("")).alias("v"))).alias("last"),
    )
    if start is not None:
        origin = _order(F.lit(None).cast("timestamp"), F.lit(None).cast("bigint"))
        st = start.select(
            "rec_key",
            F.lit(None).cast(ORDER_TYPE).alias("d_at"),
            F.struct(origin.alias("at"), F.col("first_name").alias("v")).alias("first"),
            F.struct(origin.alias("at"), F.col("last_name").alias("v")).alias("last"),
        )
        ev = st.unionByName(ev)
    return ev


def change_summary(start: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Per key: latest delete order and latest set (order, value) per field.

    Columns: rec_key, d_at, first_at, first_value, last_at, last_value.
    """
    return summarize(summary_rows(start, changes))


def summarize(ev: DataFrame) -> DataFrame:
    """Fold (rec_key, d_at, first, last) rows to one row per key by taking maxima.

    A NULL-time origin sorts before every real event, and max ignores absent
    (NULL) entries, so this also merges an existing summary with new events.
    """
    agg = ev.groupBy("rec_key").agg(
        F.max("d_at").alias("d_at"), F.max("first").alias("first"), F.max("last").alias("last")
    )
    return flat_summary(agg, ["rec_key"])


def flat_summary(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Folded rows with the time and value of each field's latest set in columns of their own."""
    return rows.select(
        *keep, "d_at",
        F.col("first.at").alias("first_at"), F.col("first.v").alias("first_value"),
        F.col("last.at").alias("last_at"), F.col("last.v").alias("last_value"),
    )


def as_summary_rows(summary: DataFrame) -> DataFrame:
    """Summary rows back in the (rec_key, d_at, first, last) form ``summarize`` folds."""
    return summary.select(
        "rec_key", "d_at",
        F.when(F.col("first_value").isNotNull(), F.struct(F.col("first_at").alias("at"), F.col("first_value").alias("v"))).alias("first"),
        F.when(F.col("last_value").isNotNull(), F.struct(F.col("last_at").alias("at"), F.col("last_value").alias("v"))).alias("last"),
    )


def _after(at: Column, d_at: Column) -> Column:
    """A set at ``at`` survives the latest delete ``d_at``; the origin is older than any delete."""
    origin = at.isNotNull() & at.changed_at.isNull()
    real_after = at.isNotNull() & at.changed_at.isNotNull() & (d_at.isNull() | (at > d_at))
    return (origin & d_at.isNull()) | real_after


def with_names(summary: DataFrame) -> DataFrame:
    """``summary`` with first_name and last_name after all changes; both are NULL for a deleted record."""
    first_live = _after(F.col("first_at"), F.col("d_at"))
    last_live = _after(F.col("last_at"), F.col("d_at"))

    def name(live: Column, value: str) -> Column:
        return F.when(live, F.col(value)).when(first_live | last_live, F.lit(""))

    return summary.withColumns({"first_name": name(first_live, "first_value"), "last_name": name(last_live, "last_value")})


def current_names(summary: DataFrame) -> DataFrame:
    """Records existing after all changes: (rec_key, first_name, last_name)."""
    return with_names(summary).filter("first_name is not null").select("rec_key", "first_name", "last_name")


def start_state(person_lines: DataFrame) -> DataFrame:
    """Delivered records reduced to one per key (the merge's start state)."""
    recs = R.read_records(person_lines, keep=["src_file", "line_no", "landed_at"])
    return current_records(recs).select("rec_key", "first_name", "last_name")
