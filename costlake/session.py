"""Session helpers: building a session, the shared work folder, snapshots, shipping code.

Jobs write snapshots, rejects and stream checkpoints under one shared folder. On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the jobs read it
from the session and only fall back to a folder under the SQL warehouse (itself a
shared location on a cluster) when no checkpoint folder is configured.
"""

from __future__ import annotations

import os
import threading
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "costlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.default.parallelism", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    ``spark.checkpoint.dir`` wins. When it is unset the folder ``costlake-work`` under
    the SQL warehouse is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` lands in the same place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").removeprefix("file:")
    folder = warehouse.rstrip("/") + "/costlake-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder  # the same in every session, so that streams find their state again


def run_id() -> str:
    """A unique, time-ordered name for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(spark: SparkSession, table: str, run: str | None = None) -> str:
    """A fresh snapshot folder for ``table``; snapshots are never overwritten."""
    return f"{work_dir(spark)}/{table}/{run or run_id()}"


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return it read back (this also cuts lineage)."""
    spark = df.sparkSession
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def ship_package(spark: SparkSession) -> None:
    """Make the ``costlake`` package importable on executors.

    The package is zipped into the shared work folder once per application and added
    with ``addPyFile``; executors that already see the package on their path are
    unaffected.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = f"{work_dir(spark)}/_code/{app}"
        local_target = target[len("file:"):] if target.startswith("file:") else target
        if "://" in local_target:
            # Remote shared storage: executors receive the code through the job's own
            # submission (--py-files); nothing to do here.
            _SHIPPED.add(app)
            return
        os.makedirs(local_target, exist_ok=True)
        archive = os.path.join(local_target, "costlake.zip")
        if not os.path.exists(archive):
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
                for root, _dirs, files in os.walk(pkg_dir):
                    if "__pycache__" in root:
                        continue
                    for name in files:
                        if name.endswith(".py") or name.endswith(".sql"):
                            full = os.path.join(root, name)
                            rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                            zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(app)
