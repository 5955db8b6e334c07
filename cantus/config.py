"""Session settings, output locations and lineage cuts shared by every job."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are tuned for. Adaptive execution coalesces small shuffles and
#: splits skewed join partitions at run time; UTC keeps daily reports stable. Checkpoint files go
#: once no DataFrame needs them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

#: Setting that names the folder where jobs write their tables.
OUTPUT_DIR_KEY = "cantus.output.dir"


def build_session(master: str | None = None, app_name: str = "cantus", **conf: str) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``cantus.output.dir``, else the SQL warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "cantus")
    return root


def output_path(spark: SparkSession, name: str) -> str:
    """Path of the table ``name`` under :func:`output_root`."""
    return os.path.join(output_root(spark), name)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, registered with the context.

    Returns ``None`` when the session names none; callers then keep lineage and persist.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably before it is reused several times.

    With a shared checkpoint folder the frame is checkpointed there, so a lost executor
    recomputes nothing upstream. Without one it is persisted to memory and disk, which
    still survives executor loss by recomputation.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
