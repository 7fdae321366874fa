"""Session settings and shared work folders.

Every time in the library is a UTC instant, so the session time zone is pinned
to UTC before any time is truncated, formatted or parsed.

Jobs that write tables or cut lineage put their files under the shared folder
named by the session's checkpoint directory (``spark.checkpoint.dir``), which a
cluster places on storage every executor can reach.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session (one machine) without one gets a fresh temporary
    folder; on a cluster an unset checkpoint directory is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="depthbook-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "every executor can reach; jobs keep their tables and checkpoints there"
        )
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database(folder: str) -> str:
    """A database name for the tables of one run, after its fresh folder."""
    return folder.rpartition("/")[2].replace("-", "_")


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when Spark sends them
    to executors, so Python workers need not import this package: only pandas,
    NumPy and PyArrow, which PySpark itself requires for Arrow-based operators.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
