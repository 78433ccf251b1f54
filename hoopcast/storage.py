"""Where jobs write: a shared folder named by the session.

Jobs that materialise tables (stored extracts, per-game statistics, exports,
stream state, models) write below the folder the cluster names in
``spark.checkpoint.dir``, or below the warehouse folder where that is unset.
All executors share both, so written tables survive the loss of any executor
and cut long lineages.
"""

from __future__ import annotations

import hashlib
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else the one set on the context, else the warehouse.

    A context makes a folder with a name of its own in the one it is given, so
    its parent is what later sessions find again.  On a cluster a warehouse on
    the local disk is shared by nobody, which is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.getCheckpointDir():
        folder = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and folder.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/hoopcast/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored in a fresh folder of ``job`` and read back, so that later steps start from files."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over the tables in ``source`` shares."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/hoopcast/{job}/{name}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``path`` names, for tasks that read or write files of their own, and the path within it."""
    scheme, colon, rest = path.partition(":")
    return fs.FileSystem.from_uri("/" + rest.lstrip("/") if colon and scheme == "file" else path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
