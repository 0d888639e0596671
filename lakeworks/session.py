"""Session helpers: a sensible local session for tools and tests, and the shared work folder.

Jobs that write intermediate or final folders put them under the session's shared work
folder.  On a cluster that is the folder named by ``spark.checkpoint.dir`` (or the
``lakeworks.work.dir`` setting, when a separate folder is wanted); both must live on shared
storage so that a lost executor or a restarted driver finds the files again.  Only a local
session without either setting gets a fresh temporary folder, which is then also used as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "lakeworks.work.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "lakeworks", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LAKEWORKS_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(shuffle_partitions: int = 4000, advisory_partition_mb: int = 256) -> dict[str, str]:
    """Settings these jobs are designed for on a large cluster.

    Adaptive execution sizes shuffles at run time (coalescing small partitions toward the
    advisory size and splitting skewed ones), converts a join to a broadcast only when the
    measured side is under the threshold, and the initial shuffle partition count is sized for
    roughly ``advisory_partition_mb`` per partition at the largest shuffle.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.storeAssignmentPolicy": "ANSI",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``lakeworks.work.dir``, then ``spark.checkpoint.dir``.  A local session with neither
    gets a new temporary folder, registered as both.  A cluster session with neither is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.conf
    root = conf.get(WORK_DIR_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} (or {WORK_DIR_KEY}) to a shared folder before running lakeworks jobs"
        )
    root = tempfile.mkdtemp(prefix="lakeworks-")
    conf.set(WORK_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` under the shared root (not created)."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def run_jobs(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions (zero-argument callables) from driver threads at once.

    Small jobs then share the cluster instead of queueing one after another; each still runs
    as an ordinary Spark job with its own stages and retries.  The first failure is re-raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
