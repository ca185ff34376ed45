"""The monthly screening job and its variants.

``screen_lines`` is the core: raw record lines in, one screened row per line
out. The jobs around it publish the verdict and detail folders, the two-stage
tagged form, and a resumable form that publishes one source file at a time.

Plan shape: the record lines are read twice, once to collect the distinct
lower-cased names (map-side partial aggregation keeps that shuffle small) and
once to attach the per-name hits, which are joined back by name. The hit table
holds only flagged distinct names; adaptive execution broadcasts it when its
measured size allows and falls back to a shuffle join otherwise, with skew
splitting for hot names. No record is ever grouped.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.operators import detect as D
from lexiscreen.sources import lexicon as LX
from lexiscreen.sources import records as R
from lexiscreen.sources import tagged as TG
from lexiscreen.storage import unused_name

SCREEN_COLUMNS = ["src_file", "line_no", "rec_key", "flag", "field", "reason", "pattern"]
SCREEN_SCHEMA = "src_file string, line_no bigint, rec_key string, flag int, field string, reason string, pattern string"
RUN_SCHEMA = "finished string, folder string"


def screen_records(records: DataFrame, m: D.Matcher) -> DataFrame:
    """Screen read records on first then last name."""
    return D.screen_fields(records, R.NAME_FIELDS, m)


def screen_lines(lines: DataFrame, m: D.Matcher, keep: list[str] | None = None) -> DataFrame:
    """One screened row per record line: key, flag, winning field, value, reason, pattern."""
    return screen_records(R.read_records(lines, keep=keep), m)


def details(screened: DataFrame, keep: Sequence[str] = ("src_file", "line_no", "rec_key")) -> DataFrame:
    """One explanation per flagged row, after the columns to ``keep`` where there are such."""
    keep = [c for c in keep if c in screened.columns]
    return screened.filter(F.col("flag") == 1).select(
        *keep, "field", "value", "reason", "pattern",
        D.message(F.col("value"), F.col("reason"), F.col("pattern")).alias("message"),
    )


def reason_counts(screened: DataFrame) -> DataFrame:
    """Flagged rows per winning rule (partial and final aggregation)."""
    return screened.filter(F.col("flag") == 1).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def screen_delivery_job(
    spark: SparkSession,
    lines: DataFrame,
    load_terms: Callable[[], D.Matcher],
    out_dir: str,
    version: str,
) -> DataFrame:
    """Screen a delivery's lines and publish what :func:`screen_records_job` does."""
    return screen_records_job(spark, lambda: R.read_records(lines), load_terms, out_dir, version)


def screen_records_job(
    spark: SparkSession,
    load_records: Callable[[], DataFrame],
    load_terms: Callable[[], D.Matcher],
    out_dir: str,
    version: str,
) -> DataFrame:
    """Screen read records and publish verdicts, details, rule counts and a run report.

    ``load_terms`` gives the expanded term list; as the first step of the run,
    its failure is reported like any other.

    The screened rows are written once as a Parquet table, which cuts the
    lineage, and every published folder is derived from it, so the three
    outputs agree with each other. A run writes to a folder of its own and
    enters it in ``published`` when all is there. Until then readers, who ask
    :func:`latest_run`, get the previous run's outputs, and so they do if a
    run fails. Returns the screened rows read back from that table.
    """
    run = f"{out_dir}/runs/{unused_name()}"
    report: dict = {"list_version": version, "started": dt.datetime.now(dt.UTC).isoformat(), "steps": []}
    step = "start"
    try:
        step = "load_terms"
        m = load_terms()
        report["steps"].append(step)

        step = "screen"
        screened = screen_records(load_records(), m)
        table_path = f"{run}/screened"
        screened.write.parquet(table_path)
        report["steps"].append(step)
        stored = spark.read.parquet(table_path)

        step = "write_verdicts"
        TG.write_text(TG.verdict_lines(stored), f"{run}/verdicts")
        report["steps"].append(step)

        step = "write_details"
        TG.write_text(TG.detail_lines(details(stored)), f"{run}/details")
        report["steps"].append(step)

        step = "count_reasons"
        counts = reason_counts(stored)
        counts.write.parquet(f"{run}/reason_counts")
        report["reason_counts"] = {r["reason"]: r["n"] for r in spark.read.parquet(f"{run}/reason_counts").collect()}
        report["steps"].append(step)

        step = "publish"
        entry = spark.createDataFrame([(dt.datetime.now(dt.UTC).isoformat(), run)], RUN_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/published")
        report["steps"].append(step)
        report["outcome"] = "succeeded"
    except Exception as exc:
        report["outcome"] = "failed"
        report["failed_step"] = step
        report["error"] = str(exc)
        _write_report(spark, f"{out_dir}/report", report)
        raise
    _write_report(spark, f"{out_dir}/report", report)
    return stored.select(*SCREEN_COLUMNS)


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """The folder with the screened, verdicts, details and reason_counts of the last run that finished."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{out_dir}/published").orderBy(F.desc("finished")).first().folder


def screen_to_tagged_job(lines: DataFrame, m: D.Matcher, out_path: str | None = None) -> DataFrame:
    """Screen and produce the mixed tagged dataset; optionally write it as gzip text.

    A record's detail row is emitted right before its output row within the
    same partition, so the written text keeps that order inside each file.
    """
    screened = screen_lines(lines, m)
    tagged = TG.tagged_rows(screened, D.message(F.col("value"), F.col("reason"), F.col("pattern")))
    if out_path is not None:
        TG.write_text(TG.tagged_text(tagged), out_path)
    return tagged


def split_tagged_job(tagged_lines: DataFrame, details_path: str, verdicts_path: str) -> DataFrame:
    """Split a tagged dataset into the details and verdicts folders."""
    tagged = TG.read_tagged(tagged_lines)
    TG.write_split(tagged, details_path, verdicts_path)
    return TG.split_verdicts(tagged).select("rec_key", "flag")


# --- Resumable screening ------------------------------------------------------


#: Source files screened and published together.
FILES_PER_STEP = 50


def resumable_screen(
    spark: SparkSession,
    lines: DataFrame,
    m: D.Matcher,
    out_dir: str,
    version: str,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Screen only the source files not yet published for this term-list version, some files at a time.

    A step writes the screened rows, verdicts and details of its files into
    partitions of their own, replacing what a stopped run may have left there,
    and then adds the files to the log. Readers take logged files only, so a
    file is visible all or nothing, and a restarted run goes on with the first
    step that was not logged.
    """
    log_path = f"{out_dir}/published"
    done = _published(spark, log_path, version)
    files = lines.select("src_file").distinct()
    pending = [r.src_file for r in (files.join(done, "src_file", "left_anti") if done is not None else files).sort("src_file").collect()]

    def publish(rows: DataFrame, kind: str, form: str, **options: str) -> None:
        writer = rows.write.mode("overwrite").partitionBy("src_file").options(partitionOverwriteMode="dynamic", **options)
        writer.format(form).save(f"{out_dir}/{kind}/list_version={version}")

    for start in range(0, len(pending), files_per_step):
        step = pending[start : start + files_per_step]
        screened = D.materialize(screen_lines(lines.filter(F.col("src_file").isin(step)), m))
        publish(screened, "screened", "parquet")
        publish(TG.verdict_lines(screened, ["src_file"]), "verdicts", "text", compression="gzip")
        publish(TG.detail_lines(details(screened), ["src_file"]), "details", "text", compression="gzip")
        spark.createDataFrame([(version, f) for f in step], "list_version string, src_file string").write.mode("append").parquet(log_path)
    return read_published(spark, out_dir, version)


def _published(spark: SparkSession, log_path: str, version: str) -> DataFrame | None:
    try:
        log = spark.read.parquet(log_path)
    except Exception:
        return None
    return log.filter(F.col("list_version") == version).select("src_file").distinct()


def read_published(spark: SparkSession, out_dir: str, version: str) -> DataFrame:
    """The screened rows of every published file of a version; none if no file is published."""
    published = _published(spark, f"{out_dir}/published", version)
    if published is None or published.isEmpty():
        return spark.createDataFrame([], SCREEN_SCHEMA)
    data = spark.read.parquet(f"{out_dir}/screened/list_version={version}")
    return data.join(published, "src_file", "left_semi").select(*SCREEN_COLUMNS)


def published_lines(spark: SparkSession, out_dir: str, version: str, kind: str) -> DataFrame:
    """src_file and value of the 'verdicts' or 'details' lines of every published file."""
    written = spark.read.schema("value string, src_file string").option("lineSep", "\n").text(f"{out_dir}/{kind}/list_version={version}")
    return written.join(_published(spark, f"{out_dir}/published", version), "src_file", "left_semi")


# --- Screening every field ------------------------------------------------------


def screen_all_fields(lines: DataFrame, m: D.Matcher) -> DataFrame:
    """Screen every non-empty field of each line in index order; the first field with a hit wins.

    Most lines hold a symbols-only field, such as a timestamp, which is found
    in the line itself. Only the fields before it can still win, so only those
    are looked up in the term list, and only their hits are grouped, by line
    position (rows sharing a position are equal), and joined back.
    """
    before = T.before_symbols_only(F.col("line"), m.rules.symbols_only_min_len)
    fields = lines.select("src_file", "line_no", F.posexplode(R.split_line(before)).alias("idx", "value")).filter("value != ''")
    values = fields.select(F.lower("value").alias("norm")).distinct()
    hits = D.sized_broadcast(D.materialize(D.screen_values(values, m).select("norm", "reason", "pattern")))
    hit_fields = fields.join(hits, F.lower(F.col("value")) == F.col("norm"))
    winners = hit_fields.groupBy("src_file", "line_no").agg(F.min(F.struct("idx", "reason", "pattern")).alias("w"))
    winners = D.sized_broadcast(D.materialize(winners))
    base = lines.select("src_file", "line_no", F.substring_index("line", ",", 1).alias("rec_key"), "line", before.alias("before"))
    symbols = F.struct((F.size(R.split_line(F.col("before"))) - 1).alias("idx"), F.lit(T.ONLY_SYMBOLS).alias("reason"), F.lit(None).cast("string").alias("pattern"))
    only_symbols = F.when(F.octet_length("before") < F.octet_length("line"), symbols)
    out = base.join(winners, ["src_file", "line_no"], "left").withColumn("w", F.coalesce("w", only_symbols))
    return out.select(
        "src_file", "line_no", "rec_key",
        F.col("w").isNotNull().cast("int").alias("flag"),
        F.col("w.idx").alias("field_index"),
        F.col("w.reason").alias("reason"),
        F.col("w.pattern").alias("pattern"),
    )


# --- Deliveries as files, and passing them on ---------------------------------


def screen_part_files(spark: SparkSession, delivery: str, term_list: str, out_dir: str, version: str) -> DataFrame:
    """:func:`screen_records_job` on text part files, plain or gzip, and a text term list."""

    def load_terms() -> D.Matcher:
        return D.build_matcher(LX.read_term_list(LX.read_lexicon_text(spark, term_list, version), version))

    return screen_records_job(spark, lambda: R.read_text_records(spark, delivery), load_terms, out_dir, version)


def redact_names(lines: DataFrame, m: D.Matcher) -> DataFrame:
    """Each line with its flagged name fields emptied, and how many those are; the rest of the line stays as it is."""
    records = R.read_records(lines, keep=["src_file", "line_no", "line"])
    columns = [column for _, column in R.NAME_FIELDS]
    hits = D.sized_broadcast(D.materialize(D.screen_values(D.distinct_values(records, columns), m).select("norm")))
    for column in columns:
        hit = hits.select(F.col("norm").alias(f"{column}_hit"))
        records = records.join(hit, D.norm_of(F.col(column)) == F.col(f"{column}_hit"), "left")
    first, last = (F.col(f"{column}_hit").isNotNull() for column in columns)

    def kept(value: Column, i: Column) -> Column:
        return F.when((i == R.FIRST_FIELD) & first | (i == R.LAST_FIELD) & last, F.lit("")).otherwise(value)

    line = F.array_join(F.transform(R.split_line(F.col("line")), kept), ",")
    return records.select("src_file", "line_no", line.alias("line"), (first.cast("int") + last.cast("int")).alias("n_emptied"))


def redact_delivery(lines: DataFrame, m: D.Matcher, path: str) -> DataFrame:
    """Write the redacted delivery as text files, a folder for each source file, in place of the previous one."""
    redacted = D.materialize(redact_names(lines, m))
    ordered = redacted.repartitionByRange("src_file", "line_no").sortWithinPartitions("src_file", "line_no")
    ordered.select("src_file", "line").write.mode("overwrite").partitionBy("src_file").text(path)
    return redacted
