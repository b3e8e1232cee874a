"""Session settings and the shared folder used to cut lineage.

Jobs never pick a machine-local folder on a cluster: they read the shared
folder named by ``spark.checkpoint.dir``. Only a local-mode session without
that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution with skew splitting,
# UTC timestamps and exact (ANSI) arithmetic. Streaming state (deduplication
# of every change id, which late events forbid expiring) lives in RocksDB on
# local disk, not on the executor heap. HotSpot never JIT-compiles a
# method above 8000 bytecodes, so generated code is split below that size
# instead of running interpreted.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "churnscope") -> SparkSession:
    """A local session with the recommended settings (tests and laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder. When none is configured, a local
    session gets a fresh temporary folder; a cluster session is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder "
                               "(HDFS, S3, ...) before running churnscope jobs")
        configured = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


OUTPUT_ROOT_CONF = "churnscope.outputRoot"


def output_dir(spark: SparkSession, label: str) -> str:
    """Folder for the tables that a job keeps under ``label``.

    With ``churnscope.outputRoot`` set, every run uses the same folder there, so a
    rerun replaces the tables of the one before and a stream finds its progress.
    Otherwise each run gets a fresh folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return f"{root.rstrip('/')}/{label}" if root else run_dir(spark, label)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
