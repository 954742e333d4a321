"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


# Arrow batches handed to Python tasks are cut at this size as well as at the
# record limit, so a batch of archive payloads stays small.
ARROW_BATCH_BYTES = 64 << 20


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster defaults the jobs expect."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("skyroutes")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor reaches.  Only a local-mode session without that setting gets a
    fresh folder of its own, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="skyroutes-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def resolved_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: like Spark's readers, one without belongs to the default filesystem."""
    if ":/" in path:
        return path
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    folder = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(location)
    return folder


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``: a lost executor costs a
    re-read of the written files, not a recomputation.  Parquet keeps the
    intermediate compressed and columnar, and the re-read plan carries real
    size statistics, so adaptive execution can choose joins by them.
    """
    spark = df.sparkSession
    path = f"{new_work_folder(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small frame with Spark's reliable checkpoint in the checkpoint root.

    For per-round state of iterative jobs (one row per graph node): cheaper
    per round than a table write, and equally safe against lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (Arrow UDFs, grouped maps, sinks).

    The package is zipped once per application and registered with
    ``addPyFile``; Spark distributes it to every executor.  Clusters that
    install the package on all nodes lose nothing by the extra copy.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    target = os.path.join(tempfile.mkdtemp(prefix="skyroutes-code-"), "skyroutes.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
