"""Read raw record lines by field position.

A record is one comma-separated line with no header and no quoting: it is split
at every comma, nothing is trimmed, and a field past the end of a short line is
the empty string. Field 0 is the record key, 5 the first name and 7 the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscreen.storage import sized_broadcast, store

#: Lines whose field values are counted together in one task.
PROFILED_LINES = 25_000

KEY_FIELD = 0
FIRST_FIELD = 5
LAST_FIELD = 7
EXPECTED_FIELDS = 81

NAME_FIELDS = [("first", "first_name"), ("last", "last_name")]


def field_at(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; '' past the end."""
    return F.coalesce(F.get(parts, index), F.lit(""))


def split_line(line: Column) -> Column:
    return F.split(line, ",", -1)


def read_records(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """rec_key, first_name, last_name and n_fields from each line, one row per line."""
    keep = keep if keep is not None else [c for c in ("src_file", "line_no") if c in lines.columns]
    parts = split_line(F.col(line_col))
    return lines.select(
        *keep,
        field_at(parts, KEY_FIELD).alias("rec_key"),
        field_at(parts, FIRST_FIELD).alias("first_name"),
        field_at(parts, LAST_FIELD).alias("last_name"),
        F.size(parts).alias("n_fields"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (src_file, line_no) once; rows equal in it are equal in every column.

    Few positions repeat. Only their lines are shuffled; all others stay where they are.
    """
    position = ["src_file", "line_no"]
    repeated = store(lines.groupBy(*position).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*position))
    repeated = sized_broadcast(repeated)
    return lines.join(repeated, position, "left_anti").unionByName(lines.join(repeated, position, "left_semi").dropDuplicates(position))


def profile_fields(lines: DataFrame) -> DataFrame:
    """For each file and field position (from 0): how many lines have the field, and what it holds.

    Equal values of a field are counted together first, in every task. So a
    value that fills a whole column costs no more than a rare one, and the
    number of different values is exact. A task gets about ``PROFILED_LINES``
    lines, so the values that it holds do not grow with the delivery.
    """
    position = ["src_file", "line_no"]
    dealt = lines.select(*position, "line").repartition(lines.count() // PROFILED_LINES + 1, *position)
    fields = dealt.dropDuplicates(position).select("src_file", F.posexplode(split_line(F.col("line"))).alias("field_index", "value"))
    values = fields.groupBy("src_file", "field_index", "value").agg(F.count(F.lit(1)).alias("n"))

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value, length = F.col("value"), F.length("value")
    return values.groupBy("src_file", "field_index").agg(
        F.sum("n").alias("n_lines"),
        lines_where(value == "").alias("n_empty"),
        lines_where(value == "null").alias("n_null_text"),
        lines_where(value.rlike(r"\A-?[0-9]+\z")).alias("n_number"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def load_person_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered record lines table (src_file, line_no, landed_at, line)."""
    return spark.read.parquet(path)


def read_record_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a delivery's text part files, plain or gzip: src_file, line_no and line.

    Only a line feed ends a line. ``src_file`` is the name that a folder
    ``src_file=<name>`` gives, or else the file's path, and ``line_no`` counts a
    file's lines from 1. Large files are read in several blocks; a block's
    lines are numbered on from the lines of the blocks before it.
    """
    return _numbered(_text_lines(spark, path))


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_records` on the lines of text part files; only these fields are stored, not the whole lines."""
    return _numbered(read_records(_text_lines(spark, path), keep=["src_file", "path", "block", "id"]))


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("src_file").cast("string") if "src_file" in text.columns else F.col("_metadata.file_path")
    return text.select(
        name.alias("src_file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """``line_no`` in place of the path, block and id of each row; the rows are stored, so that ids stay fixed."""
    rows = store(rows)
    blocks = rows.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    blocks = sized_broadcast(store(blocks.select("path", "block", shift.alias("shift"))))
    others = [c for c in rows.columns if c not in ("src_file", "path", "block", "id")]
    return rows.join(blocks, ["path", "block"]).select("src_file", (F.col("id") + F.col("shift")).alias("line_no"), *others)


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not have the delivery's shape, with the first failing check.

    'field_count' when the line does not have exactly 81 fields; 'bad_key' when
    field 0 is not exactly ten ASCII digits. A trailing carriage return does
    not change the field count. The lines stay in screening; this is a report.
    """
    parts = split_line(F.col("line"))
    key = field_at(parts, KEY_FIELD)
    problem = F.when(F.size(parts) != EXPECTED_FIELDS, F.lit("field_count")).when(
        ~key.rlike(r"\A[0-9]{10}\z"), F.lit("bad_key")
    )
    return lines.select(
        "src_file", "line_no", F.size(parts).alias("n_fields"), problem.alias("problem"), "line"
    ).filter(F.col("problem").isNotNull())
