"""Session construction and the shared work folder.

Jobs that must write intermediate or final tables (reports, streaming state,
merge targets) put them under the folder that the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster; a
machine-local temporary folder would lose data when an executor disappears.
Only on a local master, where no such folder is configured, does the library
pick a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "kontor",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that joins whose sides turn out small become broadcast
    joins at run time, skewed join partitions are split, and shuffle
    partitions are coalesced. The session time zone is UTC because ledger
    timestamps carry no zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master.startswith("local"):  # on a cluster, the number follows the data's size
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for tables the jobs write, read from ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop), a new
    temporary folder is created and made the context's checkpoint folder. On
    any other master the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs"
        )
    # The setting itself is fixed once the context runs; the context's
    # checkpoint folder is what later calls read back.
    local = tempfile.mkdtemp(prefix="kontor-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared work folder for one written table."""
    base = shared_work_dir(spark)
    return f"{base}/{name}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    """True for plain file-system paths (no URI scheme other than ``file:``)."""
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for paths handed to Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
