"""Where jobs keep the tables, models and stream checkpoints they write.

Every job writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, object store), never a machine-local temporary folder.  Only a local
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe import __version__

_local_roots: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session settings."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lathe jobs")
        key = id(sc)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="lathe-")
        root = _local_roots[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable tag for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def content_tag(table: DataFrame) -> str:
    """A tag of the files a table is read from (path, size, modification time): it changes with its content.

    Files are listed, not read.
    """
    files, total = table.inputFiles(), None
    if files:
        listed = table.sparkSession.read.format("binaryFile").load(files)
        signs = listed.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
        total = signs.agg(F.sum("file")).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:12]


def job_path(spark: SparkSession, source: str, job: str, *parts: str) -> str:
    """Folder for one job's output over one input folder; stable, so reruns overwrite it."""
    return "/".join([work_root(spark), f"lathe-{__version__}", input_tag(source), job, *parts])


def blocks_for(rows: int, rows_per_block: int) -> int:
    """Blocks that hold ``rows_per_block`` rows each on average."""
    return max(1, -(-rows // rows_per_block))


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that are no longer used.

    It does so once the driver's JVM has collected them, which can take longer than many jobs as little runs there.
    A job that has just ended is still held for a moment, so the second collection finds what the first one can't.
    """
    for pause in (0.5, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)
