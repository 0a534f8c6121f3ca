"""Session settings and shared working folders.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder chosen by the library.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, AQE with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "comarca", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the settings that change results (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A local session without one gets a temporary folder, since all its tasks
    run on this machine. On a cluster a missing setting is an error: executors
    and restarts need a folder that every node sees.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for "
                "checkpoints and staged tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="comarca-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/comarca/{job}/{run_id or uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Turn a ``file:`` URI into a plain path for Python-side writers.

    Executor-side writers use Python file APIs, so the folder must be mounted
    on every node; other schemes are refused rather than silently written to
    a local disk.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"executor-side file writers need a mounted path, got {path!r}")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Functions given to ``mapInPandas`` / ``applyInPandas`` live in this package,
    so executors must import it.  When it is installed on the cluster nothing is
    needed; otherwise the package is zipped into the shared checkpoint folder and
    added with ``addPyFile``.  If that folder is not a mounted path, the
    functions are pickled by value instead.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_comarca_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        folder = local_path(job_folder(spark, "_pyfiles"))
    except (ValueError, RuntimeError):
        from pyspark import cloudpickle

        import comarca
        cloudpickle.register_pickle_by_value(comarca)
        sc._comarca_shipped = True
        return
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "comarca.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._comarca_shipped = True
