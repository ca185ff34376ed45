"""Read and check the banned-term list.

The term list arrives as text lines, several monthly versions in one table
``(list_version, line_no, term)``. A line loses one trailing carriage return
and is lower-cased; nothing is trimmed, so a leading space is part of a term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscreen.functions import text as T


class LexiconError(ValueError):
    """Raised when a term-list version is missing or holds no usable term."""


def in_force_from(version: str) -> Column:
    """The first instant (UTC) of the month that names a version."""
    return F.lit(f"{version}-01T00:00:00Z").cast("timestamp")


def version_in_force(at: Column, versions: list[str]) -> Column:
    """The version that holds at a time: the last one in force by then, or the first one before that."""
    first, *later = sorted(versions)
    version = F.lit(first)
    for v in later:
        version = F.when(at >= in_force_from(v), F.lit(v)).otherwise(version)
    return version


def load_term_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the term-list table from Parquet."""
    return spark.read.parquet(path)


def read_lexicon_text(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Read a plain text term list, one term per line, as term-list rows."""
    # Ids grow with the position in the file, which is all 'repeated' needs.
    return spark.read.option("lineSep", "\n").text(path).select(
        F.lit(version).alias("list_version"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("term"),
    )


def validate_term_list(term_lines: DataFrame) -> DataFrame:
    """One row per term-list line with the first problem that applies.

    ``empty_stem``: nothing is left once every '.*' is removed.
    ``invalid_pattern``: a wildcard term that is not a valid regular expression.
    ``repeated``: an earlier line of the same version has the same term.
    """
    term = T.lower(T.strip_one_cr(F.col("term")))
    base = term_lines.select(
        "list_version", "line_no", F.col("term").alias("raw"), term.alias("term")
    )
    first_line = F.min("line_no").over(Window.partitionBy("list_version", "term"))
    problem = (
        F.when(T.strip_wildcards(F.col("term")) == "", F.lit("empty_stem"))
        .when(
            T.is_wildcard(F.col("term")) & ~T.regex_is_valid(F.col("term")),
            F.lit("invalid_pattern"),
        )
        .when(F.col("line_no") > first_line, F.lit("repeated"))
    )
    return base.withColumn("problem", problem)


def quarantined_terms(term_lines: DataFrame) -> DataFrame:
    """Term-list lines that cannot be used as they stand, with the reason."""
    return validate_term_list(term_lines).filter(F.col("problem").isNotNull())


def write_quarantine_report(quarantine: DataFrame, path: str) -> None:
    """A one-line JSON report per version naming every invalid pattern term and counting each problem."""
    per_version = quarantine.groupBy("list_version").agg(
        F.sort_array(F.collect_set(F.when(F.col("problem") == "invalid_pattern", F.col("term")))).alias("invalid_patterns"),
        F.count(F.when(F.col("problem") == "empty_stem", 1)).alias("empty_stem"),
        F.count(F.when(F.col("problem") == "invalid_pattern", 1)).alias("invalid_pattern"),
        F.count(F.when(F.col("problem") == "repeated", 1)).alias("repeated"),
    )
    per_version.coalesce(1).write.mode("overwrite").json(path)


def read_term_list(term_lines: DataFrame, version: str, check: bool = True) -> DataFrame:
    """The distinct usable lower-cased terms of one version.

    Raises :class:`LexiconError` when the version has no line or no usable term,
    so an empty or broken list never screens every record clean.
    """
    checked = validate_term_list(term_lines.filter(F.col("list_version") == version))
    terms = (
        checked.filter(
            F.col("problem").isNull()
            | (F.col("problem") == "repeated")
        )
        .select(F.lit(version).alias("list_version"), "term")
        .distinct()
    )
    if check:
        if term_lines.filter(F.col("list_version") == version).limit(1).count() == 0:
            raise LexiconError(f"term list version {version!r} has no lines")
        if terms.limit(1).count() == 0:
            raise LexiconError(f"term list version {version!r} has no usable term")
    return terms


def terms_from_values(spark: SparkSession, terms: list[str], version: str = "custom") -> DataFrame:
    """A term list given in code, lower-cased like a read one."""
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    return df.select(F.lit(version).alias("list_version"), T.lower(F.col("term")).alias("term")).distinct()


def lexicon_version_diff(term_lines: DataFrame, old: str, new: str) -> DataFrame:
    """Terms only in the new version ('added') or only in the old one ('removed')."""
    o = read_term_list(term_lines, old).select("term").withColumn("in_old", F.lit(True))
    n = read_term_list(term_lines, new).select("term").withColumn("in_new", F.lit(True))
    both = o.join(n, "term", "full_outer")
    return both.filter(F.col("in_old").isNull() | F.col("in_new").isNull()).select(
        "term", F.when(F.col("in_new"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )
