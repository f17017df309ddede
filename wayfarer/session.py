"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI arithmetic, a UTC session clock, adaptive
# execution (runtime coalescing, skew-join splitting, broadcast conversion
# based on measured sizes) and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "wayfarer", master: str | None = None,
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset (a local test
    session) is a fresh local folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors reach")
        root = tempfile.mkdtemp(prefix="wayfarer-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``.

    Jobs that write tables use it as their default target so that separate
    runs never touch each other's files.
    """
    return f"{shared_root(spark)}/wayfarer/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    Only the steps that run Python on executors (grouped streaming state,
    fetch transports) need it. The package is zipped on the driver and
    distributed with ``addPyFile``, once per session.
    """
    if spark.conf.get("spark.wayfarer.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="wayfarer-pkg-"), "wayfarer.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.wayfarer.shipped", "true")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where an expensive result (such as rows extracted from HTML pages)
    feeds several aggregations: they then read the checkpoint instead of
    recomputing it, and a lost executor does not force a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
