"""Where jobs write their tables.

Jobs that publish tables write under a root folder that must be visible to
every executor. The root is `spark.loanlens.work.dir` if the session sets it,
else the session's checkpoint folder (`spark.checkpoint.dir`). Only a
local-mode session without either gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR = "spark.loanlens.work.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR, None)
    if root:
        return root
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="loanlens-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(f"set spark.checkpoint.dir (or {WORK_DIR}) to a folder shared by all executors")


def table_path(spark: SparkSession, source_folder: str, name: str) -> str:
    """Stable location of a published table built from `source_folder`.

    Reruns on the same input land on the same path and replace it. A URI is
    taken as it is; a plain path is made absolute first.
    """
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source_folder)
    source = source_folder.rstrip("/") if is_uri else os.path.abspath(source_folder)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "tables", tag, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate table."""
    return os.path.join(work_root(spark), "scratch", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared work folder and read back.

    This cuts the lineage: later steps, retries after a lost executor included,
    read the files instead of computing `df` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """Folder where Spark writes checkpoints to cut a long lineage."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        work_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(os.path.join(work_root(spark), "checkpoints"))
    return sc.getCheckpointDir()
