"""Published verdicts of every delivery, completed week by week as late lines land.

A publication writes the deliveries that got lines in its week to a folder of
its own and then enters them in the log, all in one file. Readers take each
delivery from the folder that its latest entry names. So verdicts and details
change together, other deliveries stay as they are, and a publication that
fails half-way leaves the one before it readable.

Only the lines of new weeks are screened. What a delivery held before is taken
over from its last publication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.operators import detect as D
from lexiscreen.operators import reports as RP
from lexiscreen.plans import delivery as DL
from lexiscreen.sources import records as R
from lexiscreen.sources import tagged as TG
from lexiscreen.storage import store, unused_name

LOG_SCHEMA = "week_start date, delivery string, n_new bigint, n_lines bigint, n_flagged bigint, folder string"
ROW_SCHEMA = (
    "src_file string, line_no bigint, rec_key string, flag int, field string, value string, reason string, pattern string, delivery string"
)
FIRST_MONDAY, WEEK = "1970-01-05", 7 * 24 * 3600


def week_start(at: Column) -> Column:
    """The Monday (UTC) of the week that holds this time."""
    weeks = F.floor((F.unix_seconds(at) - 4 * 24 * 3600) / WEEK)
    return F.date_add(F.lit(FIRST_MONDAY).cast("date"), (weeks * 7).cast("int"))


def publication_log(spark: SparkSession, path: str) -> DataFrame:
    """Every delivery published so far, by week."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _latest(spark: SparkSession, path: str) -> dict[str | None, str]:
    """The folder that holds each delivery now."""
    return {r.delivery: r.folder for r in publication_log(spark, path).sort("week_start").collect()}


def _read(spark: SparkSession, path: str, folders: dict[str | None, str], kind: str) -> DataFrame:
    form, schema = ("parquet", ROW_SCHEMA) if kind == "screened" else ("text", "value string, delivery string")
    rows = spark.createDataFrame([], schema)
    for delivery, folder in folders.items():
        held = spark.read.schema(schema).format(form).load(f"{path}/publications/{folder}/{kind}")
        rows = rows.unionByName(held.filter(F.col("delivery").eqNullSafe(F.lit(delivery))))
    return rows


def published(spark: SparkSession, path: str, kind: str = "screened") -> DataFrame:
    """What readers see now: the 'screened' rows, or the text lines of 'verdicts' or 'details', of every delivery."""
    return _read(spark, path, _latest(spark, path), kind)


def _publish(spark: SparkSession, path: str, week: dt.date, new: DataFrame) -> None:
    counts = {r.delivery: r.n for r in new.groupBy("delivery").agg(F.count("*").alias("n")).collect()}
    held = {delivery: folder for delivery, folder in _latest(spark, path).items() if delivery in counts}
    folder = unused_name()
    base = f"{path}/publications/{folder}"
    _read(spark, path, held, "screened").unionByName(new).write.partitionBy("delivery").parquet(f"{base}/screened")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{base}/screened")
    texts = {"verdicts": TG.verdict_lines(rows, ["delivery"]), "details": TG.detail_lines(DL.details(rows, ["delivery"]), ["delivery"])}
    for kind, lines in texts.items():
        lines.write.partitionBy("delivery").option("compression", "gzip").text(f"{base}/{kind}")
    totals = rows.groupBy("delivery").agg(F.count("*").alias("n_lines"), F.sum("flag").alias("n_flagged")).collect()
    entries = [(week, r.delivery, counts[r.delivery], r.n_lines, r.n_flagged, folder) for r in totals]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")


def publish_weeks(spark: SparkSession, lines: DataFrame, m: D.Matcher, path: str) -> DataFrame:
    """Publish every week that ``lines`` has and the log hasn't, in order of time; returns the log.

    A week is published once, so pass it when it is over. Repeated lines count once.
    """
    done = publication_log(spark, path).select("week_start").distinct()
    weekly = lines.withColumn("week_start", week_start(F.col("landed_at"))).join(F.broadcast(done), "week_start", "left_anti")
    screened = DL.screen_lines(R.distinct_lines(weekly), m, keep=["src_file", "line_no", "week_start"])
    screened = store(screened.withColumn("delivery", F.nullif(RP.delivery_of(F.col("src_file")), F.lit(""))))
    columns = [c.split()[0] for c in ROW_SCHEMA.split(", ")]
    for week in sorted(r.week_start for r in screened.select("week_start").distinct().collect()):
        _publish(spark, path, week, screened.filter(F.col("week_start") == week).select(columns))
    return publication_log(spark, path)
