"""Session helpers: a local session for scripts and tests, and the shared
folder for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "learnlytics") -> SparkSession:
    """A local session configured for small inputs (tests and examples).

    Cluster deployments configure their own session; nothing in the library
    depends on these settings.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a folder under the system
    temporary directory is chosen and recorded in the session so that every
    later call agrees. On a cluster that folder would be a different one on
    each machine, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"learnlytics-{uuid.uuid4().hex[:8]}")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path in the shared folder for one intermediate table."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for ``mapInPandas``).

    The package is zipped once per application and handed to
    ``SparkContext.addPyFile``, which distributes it to every executor, as
    ``--py-files`` would at submit time.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="learnlytics-pkg-")
    path = os.path.join(folder, "learnlytics.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def spread(df, rows_per_task: int):
    """``df`` dealt evenly to one task per ``rows_per_task`` rows, in however many parts it came."""
    return df.repartition(max(1, -(-df.count() // rows_per_task)))


def stage_table(df, name: str):
    """Write ``df`` once to a fresh table in the shared folder and return the
    table read back.

    Used where one intermediate result feeds several branches of a plan
    (statistics joined back to the rows they summarise): the branches then
    read the written table instead of recomputing it from the raw inputs,
    and the lineage is cut, so a lost executor does not rerun the whole
    plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
