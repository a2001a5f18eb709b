"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgelens.runtime import fresh_dir, shared_root

DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared folder; later steps read it from there.

    Spark deletes the shuffle files and checkpoints of steps that nothing refers
    to any more when the driver collects garbage, which a large heap does
    rarely. It is asked to here, so that a job of many steps doesn't keep the files of all.
    """
    folder = shared_root(frame.sparkSession)
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    kept = frame.checkpoint()
    context._jvm.System.gc()
    return kept


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared folder, for small results of steps that shuffle much.

    After ``cut``, the data that the last step shuffled stays on disk beside that
    of the next one. Here, Spark deletes it as soon as the table is written.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, "stored")
    before = spark.conf.get(DELETE_SHUFFLED, None)
    spark.conf.set(DELETE_SHUFFLED, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DELETE_SHUFFLED)
        else:
            spark.conf.set(DELETE_SHUFFLED, before)
    return spark.read.schema(frame.schema).parquet(path)


def only_value(frame: DataFrame) -> bytes:
    """The binary value of a table of one row and one column, such as a model that one task has built.

    Arrow hands it on as it is. As a row, Spark's driver would hold it several
    times over: unpacked, as a Java object and pickled.
    """
    return frame.toArrow().column(0)[0].as_py()


def extended(frame: DataFrame, keep: list[str], added: str) -> StructType:
    """Schema of the ``keep`` columns of ``frame`` followed by the ``added`` ones, which are given as DDL."""
    return StructType([*(frame.schema[c] for c in keep), *StructType.fromDDL(added)])


def small(frame: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``rows`` rows; beyond that Spark plans the join itself.

    Meant for narrow tables that are cheap to count, such as the result of ``cut``.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame
