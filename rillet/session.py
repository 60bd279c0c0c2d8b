"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "rillet",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; it is read from the
    session.  Only when it is unset (a local session, a test) is a fresh
    folder created and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="rillet-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors for Pandas functions.

    Jobs that run Python on executors (``mapInPandas``, state functions) need
    the package there.  Once per application it is zipped into the shared
    checkpoint folder and added with ``addPyFile``; clusters that install the
    package on every node are unaffected.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = run_folder(spark, "pylib")
    if "://" in target and not target.startswith("file:"):
        local = tempfile.mkdtemp(prefix="rillet-pylib-")
        archive = shutil.make_archive(os.path.join(local, "rillet"), "zip",
                                      os.path.dirname(package_dir), "rillet")
    else:
        archive = shutil.make_archive(os.path.join(target.removeprefix("file:"), "rillet"),
                                      "zip", os.path.dirname(package_dir), "rillet")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20,
               waves: int = 3) -> dict[str, str]:
    """Settings that keep shuffle partitions at a size that fits executor memory.

    The shuffle partition count is the larger of ``input_bytes / partition_bytes``
    and ``waves`` tasks per core, so no task handles more than about
    ``partition_bytes`` before spilling; adaptive execution then coalesces
    small partitions to the advisory size and splits skewed ones.  File
    splits use the same size.  For 100 TB on 8,000 cores this gives about
    400,000 shuffle partitions of 256 MB.
    """
    partitions = max(int(input_bytes // partition_bytes) + 1, waves * total_cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }
