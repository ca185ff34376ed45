"""Structured Streaming forms of the screening jobs.

Sources are Parquet folders (or files) read with ``readStream``; every query
keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off.

* Screening runs per micro-batch in ``foreachBatch`` (it needs the distinct
  names of the batch and joins with the lexicon tables). Each batch writes its
  own partition ``batch_id=<id>`` with overwrite, so a batch replayed after a
  restart replaces its partial output instead of adding to it.
* Running counts and hourly windows follow the screened table batch by batch.
  Each batch has counts of its own, so one that is written again is not counted twice.
* De-duplication of re-sent lines keeps the emitted positions as streaming
  state (``dropDuplicates``).
* The change merge appends the records that a batch touches to a keyed table,
  which knows the changes it has, so replays and late events are harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.operators import detect as D
from lexiscreen.plans import delivery as DL
from lexiscreen.plans.verdict_table import VerdictTable
from lexiscreen.sources import lexicon as LX

LINE_SCHEMA = "src_file string, line_no bigint, landed_at timestamp, line string"
CHANGE_SCHEMA = (
    "change_id bigint, rec_key string, field string, new_value string, op string, "
    "changed_at timestamp, landed_at timestamp"
)


def _source(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, available_now: bool):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# --- Screening as lines arrive --------------------------------------------------


def screen_lines_stream(
    spark: SparkSession, source: str, m: D.Matcher, table: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
):
    """Screen arriving record lines and append verdict rows to ``table``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        screened = DL.screen_lines(batch, m, keep=["src_file", "line_no", "landed_at"])
        _write_batch(screened, table, batch_id)

    lines = _source(spark, source, LINE_SCHEMA, max_files)
    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def screen_with_list_updates_stream(
    spark: SparkSession, source: str, versions: Callable[[], list[str]], matcher: Callable[[str], D.Matcher], table: str,
    checkpoint: str, available_now: bool = True, max_files: int | None = None,
):
    """Screen each arriving line with the term list that was in force when it landed.

    ``versions`` is asked anew for every batch, so a list that is added while
    the stream runs is taken up without a restart. A list must be there before it comes into force.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        known = sorted(versions())
        dated = batch.withColumn("list_version", LX.version_in_force(F.col("landed_at"), known))
        used = [r.list_version for r in dated.select("list_version").distinct().collect()] or known[:1]
        keep = ["src_file", "line_no", "landed_at", "list_version"]
        parts = [DL.screen_lines(dated.filter(F.col("list_version") == v), matcher(v), keep=keep) for v in used]
        _write_batch(reduce(DataFrame.unionByName, parts), table, batch_id)

    lines = _source(spark, source, LINE_SCHEMA, max_files)
    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_screened_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*DL.SCREEN_COLUMNS)


SCREENED_SCHEMA = (
    "src_file string, line_no bigint, landed_at timestamp, rec_key string, first_name string, last_name string, "
    "n_fields int, flag int, field string, value string, reason string, pattern string, batch_id bigint"
)


def _totals_stream(
    spark: SparkSession, screened_table: str, out: str, checkpoint: str, available_now: bool,
    count: Callable[[DataFrame], DataFrame], total: Callable[[DataFrame], DataFrame],
):
    """Keep totals over the screened table, right also when one of its batches is written again.

    New files only say which batches have changed. Each of those is counted
    anew as a whole, its counts replace its earlier ones, and the totals in
    ``out`` are the sums over all batches.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        for changed in [r.batch_id for r in batch.select("batch_id").distinct().collect()]:
            _write_batch(count(spark.read.parquet(f"{screened_table}/batch_id={changed}")), f"{out}_by_batch", changed)
        total(spark.read.parquet(f"{out}_by_batch")).write.mode("overwrite").parquet(out)

    screened = spark.readStream.schema(SCREENED_SCHEMA).parquet(screened_table)
    writer = screened.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def reason_counts_stream(spark: SparkSession, screened_table: str, out: str, checkpoint: str, available_now: bool = True):
    """Running flagged-line counts per winning rule over the screened table."""
    return _totals_stream(
        spark, screened_table, out, checkpoint, available_now,
        DL.reason_counts, lambda counts: counts.groupBy("reason").agg(F.sum("n").alias("n")),
    )


def flags_by_landing_hour_stream(spark: SparkSession, screened_table: str, out: str, checkpoint: str, available_now: bool = True):
    """Lines and flagged lines per UTC hour of arrival, no row dropped as late.

    A line landing days after its hour still updates that hour, which takes a
    row per batch and hour to keep.
    """
    def count(screened: DataFrame) -> DataFrame:
        hours = screened.groupBy(F.window("landed_at", "1 hour").alias("w"))
        counts = hours.agg(F.count(F.lit(1)).alias("lines"), F.sum("flag").cast("bigint").alias("flagged"))
        return counts.select(F.col("w.start").alias("window_start"), "lines", "flagged")

    return _totals_stream(
        spark, screened_table, out, checkpoint, available_now, count,
        lambda counts: counts.groupBy("window_start").agg(F.sum("lines").alias("lines"), F.sum("flagged").alias("flagged")),
    )


def dedup_lines_stream(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                       max_files: int | None = None):
    """Pass each (src_file, line_no) on once; positions already emitted are streaming state."""
    lines = _source(spark, source, LINE_SCHEMA, max_files)
    unique = lines.dropDuplicates(["src_file", "line_no"])
    writer = unique.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- Name change feed ------------------------------------------------------------


def alert_on_changes_stream(
    spark: SparkSession, source: str, m: D.Matcher, table: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
):
    """Append an alert for every set name that a screening rule flags."""
    def each(batch: DataFrame, batch_id: int) -> None:
        sets = batch.filter((F.col("op") == "U") & F.col("new_value").isNotNull())
        values = D.distinct_values(sets, ["new_value"])
        hits = D.screen_values(values, m).select("norm", "reason")
        alerts = sets.join(hits, D.norm_of(F.col("new_value")) == F.col("norm")).select(
            "change_id", "rec_key", "field", "new_value", "reason", "landed_at"
        )
        _write_batch(alerts, table, batch_id)

    changes = _source(spark, source, CHANGE_SCHEMA, max_files)
    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def merge_changes_stream(
    spark: SparkSession, source: str, start: DataFrame, m: D.Matcher, state_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
):
    """Apply each batch of name changes to the verdict table in ``state_dir``, which writes only the records touched.

    The table knows the changes it has, so a batch that is replayed after a
    stop changes nothing.
    """
    table = VerdictTable(spark, state_dir, m, lambda: start)
    changes = _source(spark, source, CHANGE_SCHEMA, max_files)
    writer = changes.writeStream.foreachBatch(lambda batch, _: table.apply(batch) and None).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_verdict_table(spark: SparkSession, state_dir: str, m: D.Matcher | None = None) -> DataFrame:
    """The streamed verdict table as it stands."""
    return VerdictTable(spark, state_dir, m, None).read()
