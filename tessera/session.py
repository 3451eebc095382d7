"""Session helpers: local sessions for development and lineage cutting."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions when one key holds a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tessera") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a fresh local one only if none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be on
    shared storage; it is never replaced here.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tessera-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used inside iterative jobs so that lost executors recompute from the
    checkpoint rather than from the start of the loop.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's own state."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name


def spread(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions.

    Used before grouped Python tasks whose cost is compute, not bytes:
    adaptive execution would merge such small shuffle partitions into a few
    tasks, while an explicit partition count is kept, so groups run in
    parallel. The count is at most the number of groups and a few tasks per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(int(n_groups), cores * 4))
    return df.repartition(parts, *keys)
