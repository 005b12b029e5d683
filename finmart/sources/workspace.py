"""Where jobs write their outputs and lineage cuts.

Outputs go under the shared folder that the session names in
``spark.checkpoint.dir`` (every executor must see it).  A session without one
is only accepted in local mode, where a fresh temporary folder is used and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="finmart-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{checkpoint_root(spark)}/finmart/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder in which every run of ``job`` finds what earlier runs committed."""
    return f"{checkpoint_root(spark)}/finmart/{job}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def materialize(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and read it back.

    Cuts the lineage of a frame that several branches of a job reuse: each
    branch then scans the written columns it needs instead of recomputing the
    whole plan, and a lost executor never forces the upstream work again.
    Readers of some values of the columns ``by`` read only the rows with these.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return spark.read.parquet(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (none when it does not exist)."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def create_file(spark: SparkSession, path: str) -> None:
    """An empty file, as a mark; it must not exist yet."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()
