"""Session helpers: a tuned local session, and the shared folder for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and skewed join keys are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# Bytes of shuffle data per partition aimed for on a cluster, and the largest
# input split read by one task.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of input: enough shuffle
    partitions that each holds about ``TARGET_PARTITION_BYTES`` (adaptive
    execution merges them when the data turns out smaller), never fewer than
    twice the task slots, and input splits of ``MAX_SPLIT_BYTES``."""
    slots = max(1, executor_cores * executors)
    partitions = max(2 * slots, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keepwell") -> SparkSession:
    """A local session for tests and single-machine runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is
    used as is. When it is unset, a local run gets a fresh local folder; on a cluster
    that would scatter tables over machines, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    if not root:
        root = tempfile.mkdtemp(prefix="keepwell-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "keepwell", f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later steps start from it.

    A reliable checkpoint survives the loss of executors, unlike caching.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers on every executor.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``, grouped
    state) call this before planning. The package is zipped once per
    application and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keepwell-pyfiles-"), "keepwell.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
