"""Where streaming state is kept, and over how many tasks a trigger is dealt out.

A trigger holds few messages, so its fixed costs decide how fast a stream can
go: each state partition starts a task and commits its state in every trigger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A commit writes the trigger's changes; whole snapshots follow in the background.
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"
# How offsets, commits and state are written. Spark's default asks for the links and permissions of every file
# before it renames it, which on a local disk starts a process each time. There, a plain rename is atomic too.
WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_RENAME = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def trigger_tasks(spark: SparkSession) -> int:
    """One task per core."""
    return spark.sparkContext.defaultParallelism


def on_local_disk(spark: SparkSession, folder: str) -> bool:
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    scheme = hadoop.Path(folder).toUri().getScheme()
    return (scheme or hadoop.FileSystem.getDefaultUri(context._jsc.hadoopConfiguration()).getScheme()) == "file"


@contextmanager
def rocksdb_state(spark: SparkSession, *folders: str, side_by_side: int = 1) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk instead of in memory.

    They have at most one state partition per core, or per core that is theirs when
    ``side_by_side`` queries share them; a query that resumes from a
    checkpoint keeps the number it has there. ``folders`` are those that the
    queries write to, checkpoint included: if all are on a local disk, files are
    put in place by a plain rename, unless the session names a way of its own.
    A query keeps the settings that it was started with, so others are unaffected.
    Only the log of files read takes the session's settings of a little later, when the
    query opens its source: stay inside until then to have it written the same way.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), math.ceil(trigger_tasks(spark) / side_by_side))
    wanted = {STATE_STORE: ROCKSDB, CHANGES_ONLY: "true", PARTITIONS: str(partitions)}
    if folders and spark.conf.get(WRITER, None) is None and all(on_local_disk(spark, f) for f in folders):
        wanted[WRITER] = PLAIN_RENAME
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
