"""Where jobs keep the outputs and checkpoints they make, and how tables are read.

Jobs that publish files or run streams need a folder every executor can
reach. They take it from the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which a
cluster points at shared storage, falling back to the session's warehouse
directory where catalog tables live; the library never invents a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory (else its warehouse)."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skein/{job}/{uuid.uuid4().hex}"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
