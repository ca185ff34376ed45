"""From when to when each record was flagged, and why, as its names and the term list changed.

A record's names at a time follow from the latest set of each field and the
latest delete before it, which are maxima. So they are taken per hour first,
then over the hours, and last within the hour: no window holds all changes of a
key, and one that has a large share of the feed is spread over many tasks.

A new term list concerns few names. Only periods in which a record has a name
that some list flags are cut at the lists' dates; all others stay whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexiscreen.operators import changes as CH
from lexiscreen.operators import detect as D
from lexiscreen.sources import lexicon as LX
from lexiscreen.storage import sized_broadcast, store

SUMMARY = ["d_at", "first", "last"]
#: Sorts before every hour; holds the state that a record starts with.
START_HOUR = -(1 << 40)


def _in_hour() -> WindowSpec:
    return Window.partitionBy("rec_key", "hour").orderBy("at")


def _over_hours() -> WindowSpec:
    return Window.partitionBy("rec_key").orderBy("hour")


def _by_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", F.coalesce(F.floor(F.unix_seconds("at") / 3600), F.lit(START_HOUR)))


def _beside(rows: DataFrame, name: str, value: Column, after: bool = False) -> DataFrame:
    """``rows`` with ``value`` of the record's row before, or ``after``; a struct, NULL where there is none."""
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    edges = rows.groupBy("rec_key", "hour").agg(edge(value, F.struct("at")).alias("edge"))
    edges = edges.select("rec_key", "hour", step("edge").over(_over_hours()).alias("edge"))
    near = rows.withColumn("near", step(value).over(_in_hour())).join(edges, ["rec_key", "hour"])
    return near.withColumn(name, F.coalesce("near", "edge")).drop("near", "edge")


def name_states(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The names of each record from ``at`` on, until its next row; NULL names while it doesn't exist.

    ``at`` is NULL for the state in ``start`` (rec_key, first_name, last_name).
    Of several changes at one time only the state after the last one counts.
    """
    events = CH.summary_rows(start, changes)
    at = F.coalesce("d_at.changed_at", "first.at.changed_at", "last.at.changed_at")
    moments = _by_hour(events.withColumn("at", at).groupBy("rec_key", "at").agg(*[F.max(c).alias(c) for c in SUMMARY]))
    hours = moments.groupBy("rec_key", "hour").agg(*[F.max(c).alias(c) for c in SUMMARY])
    earlier = _over_hours().rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("rec_key", "hour", *[F.max(c).over(earlier).alias(f"earlier_{c}") for c in SUMMARY])
    so_far = _in_hour().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = moments.withColumns({c: F.max(c).over(so_far) for c in SUMMARY}).join(hours, ["rec_key", "hour"])
    states = states.select("rec_key", "at", *[F.greatest(c, f"earlier_{c}").alias(c) for c in SUMMARY])
    return CH.with_names(CH.flat_summary(states, ["rec_key", "at"])).select("rec_key", "at", "first_name", "last_name")


def _reasons(names: DataFrame, matchers: dict[str, D.Matcher]) -> DataFrame:
    """For each name that some list flags: the rule that flags it, by list version."""
    hits = [D.screen_values(names, m).select("norm", F.lit(v).alias("version"), "reason") for v, m in matchers.items()]
    reasons = F.map_from_entries(F.collect_list(F.struct("version", "reason")))
    return reduce(DataFrame.unionByName, hits).groupBy("norm").agg(reasons.alias("reasons"))


def verdict_history(start: DataFrame, changes: DataFrame, matchers: dict[str, D.Matcher]) -> DataFrame:
    """One row per record and unbroken period with the same flag, field and reason.

    ``matchers`` has the term lists by version, 'yyyy-MM', each in force from
    the start of its month (UTC) until the next one's; the first also before.
    ``valid_from`` is NULL for what held from the start and ``valid_to`` for what
    still holds. Times in which a record doesn't exist have no row.
    """
    versions = sorted(matchers)
    states = store(_by_hour(name_states(start, changes)))
    hits = sized_broadcast(store(_reasons(D.distinct_values(states, ["first_name", "last_name"]), matchers)))
    periods = _beside(states, "next", F.struct("at"), after=True).withColumn("until", F.col("next.at"))
    for field in ("first", "last"):
        hit = hits.select(F.col("norm").alias(f"{field}_norm"), F.col("reasons").alias(field))
        periods = periods.join(hit, D.norm_of(F.col(f"{field}_name")) == F.col(f"{field}_norm"), "left")

    def verdict(version: str) -> Column:
        first, last = F.col("first")[version], F.col("last")[version]
        field = F.when(first.isNotNull(), F.lit("first")).when(last.isNotNull(), F.lit("last"))
        return F.struct(field.alias("field"), F.coalesce(first, last).alias("reason"))

    def part(i: int) -> Column:
        """What list ``i`` makes of the period, from when it is in force; NULL if it isn't during the period."""
        begins = LX.in_force_from(versions[i]) if i else F.lit(None).cast("timestamp")
        ends = LX.in_force_from(versions[i + 1]) if i + 1 < len(versions) else F.lit(None).cast("timestamp")
        overlaps = F.coalesce(F.col("until") > begins, F.lit(True)) & F.coalesce(F.col("at") < ends, F.lit(True))
        return F.when(overlaps, F.struct(F.greatest("at", begins).alias("at"), verdict(versions[i]).alias("verdict")))

    flagged = F.col("first").isNotNull() | F.col("last").isNotNull()
    clean = F.struct(F.col("at").alias("at"), F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("reason")).alias("verdict"))
    parts = F.when(flagged, F.array_compact(F.array(*[part(i) for i in range(len(versions))]))).otherwise(F.array(clean))
    rows = periods.select("rec_key", F.col("first_name").isNotNull().alias("exists"), F.inline(parts))

    state = F.struct("exists", "verdict")
    rows = _beside(_by_hour(rows), "before", state)
    turns = rows.filter(F.col("before").isNull() | (F.col("before") != state)).drop("before")
    return _beside(turns, "next", F.struct("at"), after=True).filter("exists").select(
        "rec_key", F.col("at").alias("valid_from"), F.col("next.at").alias("valid_to"),
        F.col("verdict.reason").isNotNull().cast("int").alias("flag"), "verdict.field", "verdict.reason",
    )
