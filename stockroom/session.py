"""Spark session settings and the shared work folder.

Jobs that keep state between runs (targets, run logs, dimension snapshots,
stream checkpoints) need a folder every executor can reach.  They take it
from ``spark.checkpoint.dir``, the cluster's shared checkpoint location;
only when a session has none (a laptop or a test) is one set here, under
the session's warehouse folder.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: AQE re-plans joins and coalesces
# shuffle partitions at runtime, skewed partitions are split, decimals sum
# exactly, and timestamps are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# A task writes the partitions of a table side by side, up to so many files at
# once; to write one after the other it would first sort, and so hold, its rows.
SIDE_BY_SIDE = {"spark.sql.maxConcurrentOutputFileWriters": 60}


def build_session(master: str = "local[*]", app_name: str = "stockroom", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; for command-line runs and tests."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Spark settings that hold inside a ``with`` block, for what Spark reads from the session only."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is used and
    registered as the context's checkpoint folder, so ``checkpoint()``
    works too.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_stockroom_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor does not recompute the input) and pins
    nondeterministic columns such as partition ids, columnar and compressed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
