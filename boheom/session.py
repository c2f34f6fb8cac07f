"""Session settings and shared-folder lookups used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for. AQE re-plans joins and coalesces
# partitions at run time; skew-join splitting guards the one very large
# company that holds a tenth of every table. Small splits let a few large page
# files be parsed by many tasks. JSON objects that repeat a name keep the last value.
RECOMMENDED_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def package_root() -> str:
    """Folder that holds the ``boheom`` package (for Python workers' import path)."""
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def local_session(app: str = "boheom", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    Python workers import this package for pandas functions and stateful
    stream operators, so its folder is put on their path. On a cluster, ship
    the package with ``--py-files`` instead.
    """
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root() not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root(), *paths])
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs stage intermediate tables and progress records there, never on a
    machine-local temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's staging."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    The rows are persisted while the checkpoint is written, since writing a
    checkpoint otherwise computes the plan a second time; the persisted copy
    is released once the checkpoint files exist.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
