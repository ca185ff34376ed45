"""Tables, and the shared folder that all executors and later runs can see."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables are broadcast only when measured at or under both bounds.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``: the same one for every run of a cluster.

    A local session without that setting gets a folder of its own under the
    machine's temporary folder; on a cluster the setting is required, since
    executors don't see each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lexiscreen-"))
    return os.path.dirname(context.getCheckpointDir())


def unused_name() -> str:
    """A name that no other folder has."""
    return uuid.uuid4().hex


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/lexiscreen-{kind}/{unused_name()}"


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: write it to the shared folder and read it back.

    This cuts the lineage, so that a lost executor costs no more than the
    tasks it was running.
    """
    path = new_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _approx_bytes(df: DataFrame) -> Column:
    """Bytes of all rows: 16 for each column, and what texts and nested values hold."""
    size = F.lit(16 * len(df.columns))
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            size += F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        elif field.dataType.simpleString().startswith(("struct", "array", "map")):
            size += F.octet_length(F.to_json(F.struct(field.name)))
    return F.sum(size)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast an already computed table only when its measured size is within bounds.

    Beyond the bounds the join is left to the planner, which shuffles both sides.
    """
    rows, size = df.agg(F.count(F.lit(1)), _approx_bytes(df)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def content_tag(*tables: DataFrame) -> str:
    """A short text that changes when a row of these tables does, whatever their order."""
    tag = []
    for t in tables:
        row = F.xxhash64(*t.columns).cast("decimal(20,0)")
        n, total = t.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
        tag.append(f"{n}-{int(total) % (1 << 64):x}")
    return "_".join(tag)


def store_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``path``, made and written there by the first run that needs it.

    It counts as written once ``ready`` names its folder, so what a stopped
    run leaves behind is never read.
    """
    try:
        folder = spark.read.schema("folder string").parquet(f"{path}/ready").first().folder
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        folder = unused_name()
        make().write.parquet(f"{path}/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{path}/ready")
    return spark.read.parquet(f"{path}/{folder}")
