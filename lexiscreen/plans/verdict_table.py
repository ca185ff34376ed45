"""A verdict table keyed by record, kept up to date by a feed of name changes.

The table is a series of generations. The first one holds every record. Each
later one holds only the records that some new changes touch, with their names
and verdicts as they are then. Readers take a record's latest row; every now
and then the latest rows are written as one generation, which readers start
from.

A generation is written to a folder of its own and then entered in the log.
Only logged folders are read. So a run that stops half-way leaves the table as
it was, and running it again finds the same changes still to be applied.
Changes are known by their ids, and what a record remembers of them is a
maximum, so late, repeated and already applied changes do no harm.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.operators import changes as CH
from lexiscreen.operators import detect as D
from lexiscreen.sources import records as R
from lexiscreen.storage import sized_broadcast, store, unused_name

LOG_SCHEMA = "generation int, whole boolean, folder string"
COLUMNS = ["rec_key", "first_name", "last_name", "flag", "field", "reason"]
#: Generations after which the latest rows are brought together.
COMPACT_AFTER = 10


@dataclass
class VerdictTable:
    """The table in ``path``. ``start`` gives the records (rec_key, first_name, last_name) it begins with."""

    spark: SparkSession
    path: str
    m: D.Matcher
    start: Callable[[], DataFrame]
    compact_after: int = COMPACT_AFTER

    def log(self) -> list:
        """The generations that readers need, oldest first: the last whole one and those after it."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        newest = max(r.generation for r in rows if r.whole)
        return sorted(r for r in rows if r.generation >= newest)

    def _commit(self, generation: int, whole: bool, rows: DataFrame) -> None:
        folder = unused_name()
        rows.withColumn("generation", F.lit(generation)).write.parquet(f"{self.path}/rows/{folder}")
        entry = self.spark.createDataFrame([(generation, whole, folder)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _screened(self, summary: DataFrame, change_ids: DataFrame | None = None) -> DataFrame:
        """The rows of a generation; the ids of the changes it applies stand in rows without a record."""
        rows = D.screen_fields(CH.with_names(store(summary)), R.NAME_FIELDS, self.m).drop("value", "pattern")
        return rows.withColumn("change_id", F.lit(None).cast("long")) if change_ids is None else rows.unionByName(change_ids, allowMissingColumns=True)

    def rows(self) -> DataFrame:
        """The latest row of every record, deleted ones included, with what it remembers of its changes."""
        log = self.log()
        rows = self.spark.read.parquet(*[f"{self.path}/rows/{r.folder}" for r in log]).filter("rec_key is not null").drop("change_id")
        if len(log) == 1:
            return rows
        latest = rows.groupBy("rec_key").agg(F.max_by(F.struct(*rows.columns), "generation").alias("latest"))
        return latest.select("latest.*")

    def read(self) -> DataFrame:
        """The current verdict of every record that exists."""
        return self.rows().filter("first_name is not null").select(*COLUMNS)

    def _applied(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/rows/{r.folder}" for r in self.log()]).filter("change_id is not null").select("change_id")

    def apply(self, changes: DataFrame) -> int:
        """Apply the changes that the table doesn't have yet; returns the number of records written."""
        log = self.log()
        if not log:
            self._commit(0, True, self._screened(CH.change_summary(self.start(), changes.limit(0))))
            log = self.log()
        new = store(changes.join(self._applied(), "change_id", "left_anti"))
        events = store(CH.change_summary(None, new))
        touched = events.count()
        if not touched:
            return 0
        earlier = self.rows().join(sized_broadcast(events.select("rec_key")), "rec_key", "left_semi")
        merged = CH.summarize(CH.as_summary_rows(earlier).unionByName(CH.as_summary_rows(events)))
        generation = log[-1].generation + 1
        self._commit(generation, False, self._screened(merged, new.select("change_id").distinct()))
        if len(log) >= self.compact_after:
            ids = self._applied()
            self._commit(generation + 1, True, self.rows().drop("generation").unionByName(ids, allowMissingColumns=True))
        return touched
