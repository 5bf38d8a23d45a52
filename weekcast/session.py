"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "weekcast", **conf) -> SparkSession:
    """A session with the settings the operators are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join splitting handles the very large store.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and saved models, with its scheme.

    ``spark.checkpoint.dir`` names it.  Only a session whose executors run on this
    machine may leave it unset and gets the warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/weekcast"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, so earlier results are never overwritten."""
    return f"{work_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder that persists across runs over the same input folder."""
    import hashlib

    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/state/{name}/{tag}"


_SHIPPED: set = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Operators that run pandas UDFs call this once per application: the package
    is zipped on the driver and added with ``addPyFile``, as ``--py-files``
    would do at submit time.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="weekcast-lib-")
    zpath = os.path.join(folder, "weekcast.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
