"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary
    folder of its own machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="runaudit-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on ``df``'s inputs or on any one executor.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample(rows: DataFrame, share: str, order: list[str], most: int) -> pd.DataFrame:
    """The first ``most`` of ``rows`` by ``share``, then ``order``.

    ``share`` is SQL for a hash of the row as a number from 0 to 1. Rows far beyond the
    last one wanted are left out first, so that all tasks together send a few times
    ``most`` rows to the driver, however many there are.
    """
    bound = 4 * most / max(rows.count(), 1)
    return rows.withColumn("share", F.expr(share)).where(F.col("share") <= bound).orderBy("share", *order).limit(most).drop("share").toArrow().to_pandas()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
