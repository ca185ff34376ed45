"""Tagged text datasets and the verdict and detail folders.

A screening run can publish one mixed text dataset in which every record gives
an ``output,<key>,<flag>`` line, preceded by a ``detail,<message>,1`` line when
it is flagged. Messages may hold commas, so a line is split only on its first
and last comma. All sinks write gzip text, replacing the previous output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAGGED_SCHEMA = "tag string, payload string, code string"


def parse_tagged(line: Column) -> list[Column]:
    """tag, payload and code of one tagged line."""
    n_commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    first = F.instr(line, ",")
    # Position of the last comma: length minus the length of the text after it.
    after_last = F.substring_index(line, ",", -1)
    last = F.length(line) - F.length(after_last)
    tag = F.substring_index(line, ",", 1)
    payload = (
        F.when(n_commas >= 2, F.substring(line, first + 1, last - first - 1))
        .when(n_commas == 1, F.substring(line, first + 1, F.length(line)))
    )
    code = F.when(n_commas >= 2, after_last)
    return [tag.alias("tag"), payload.alias("payload"), code.alias("code")]


def read_tagged(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """A tagged dataset as tag, payload and code, one row per line."""
    keep = keep if keep is not None else [c for c in ("src_file", "line_no") if c in lines.columns]
    return lines.select(*keep, *parse_tagged(F.col(line_col)))


def next_rows(tagged: DataFrame) -> DataFrame:
    """The row at each position, once, keyed to look up from the position before it."""
    return tagged.dropDuplicates(["src_file", "line_no"]).select(
        "src_file", (F.col("line_no") - 1).alias("line_no"),
        F.col("tag").alias("next_tag"), F.col("payload").alias("next_payload"), F.col("code").alias("next_code"),
    )


def read_tagged_text(spark: SparkSession, path: str) -> DataFrame:
    """All part files of a tagged text dataset (compressed or not)."""
    return read_tagged(
        spark.read.option("lineSep", "\n").text(path).select(F.input_file_name().alias("src_file"), F.col("value").alias("line"))
    )


def tagged_rows(screened: DataFrame, message: Column) -> DataFrame:
    """One detail row (when flagged) followed by one output row per screened record."""
    detail = F.struct(F.lit("detail").alias("tag"), message.alias("payload"), F.lit("1").alias("code"))
    output = F.struct(
        F.lit("output").alias("tag"), F.col("rec_key").alias("payload"), F.col("flag").cast("string").alias("code")
    )
    rows = F.when(F.col("flag") == 1, F.array(detail, output)).otherwise(F.array(output))
    return screened.select(F.inline(rows))


def tagged_text(tagged: DataFrame) -> DataFrame:
    """Lines 'tag,payload,code' with no quoting, trimming or escaping."""
    return tagged.select(F.concat_ws(",", "tag", "payload", "code").alias("value"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column text dataset as gzip, replacing what was there."""
    lines.write.mode("overwrite").option("compression", "gzip").text(path)


def verdict_lines(verdicts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """'<key>,<flag>' lines, after the columns to ``keep``."""
    return verdicts.select(
        *keep,
        F.concat(F.col("rec_key"), F.lit(","), F.coalesce(F.col("flag").cast("string"), F.lit(""))).alias("value")
    )


def detail_lines(details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """'detail,<message>,1' lines, after the columns to ``keep``."""
    return details.select(*keep, F.concat(F.lit("detail,"), F.col("message"), F.lit(",1")).alias("value"))


def whole_integer(c: Column) -> Column:
    """The text as an int when it is a whole number, else NULL."""
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))


def split_verdicts(tagged: DataFrame) -> DataFrame:
    """Rows tagged exactly 'output' as rec_key and integer flag; a line without a comma has no key and gives none."""
    keep = [c for c in ("src_file", "line_no") if c in tagged.columns]
    return tagged.filter((F.col("tag") == "output") & F.col("payload").isNotNull()).select(
        *keep, F.col("payload").alias("rec_key"), whole_integer(F.col("code")).alias("flag"), "code"
    )


def split_details(tagged: DataFrame) -> DataFrame:
    """Rows tagged exactly 'detail', all three columns."""
    return tagged.filter(F.col("tag") == "detail")


def write_split(tagged: DataFrame, details_path: str, verdicts_path: str) -> None:
    """Write the details folder (lines whole) and the verdicts folder ('<key>,<code>')."""
    write_text(tagged_text(split_details(tagged)), details_path)
    v = split_verdicts(tagged)
    write_text(
        v.select(F.concat(F.col("rec_key"), F.lit(","), F.coalesce(F.col("code"), F.lit(""))).alias("value")),
        verdicts_path,
    )
