"""A folder of tables that the scan and audit jobs append to.

Each append is one ``run_id=<id>`` partition written with dynamic partition
overwrite: Spark writes the files to a staging folder and moves the partition
in at commit, so readers never see half a batch, and rerunning a batch with
the same id replaces its partition instead of adding a copy. Data partitions
are written before the marks that point past them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.sources.tables import RUN_ID, SCHEMAS, TABLES, read_table, table_path


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary
    folder of its own machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="runaudit-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Name of a new folder of tables in the shared folder."""
    return f"{checkpoint_folder(spark)}/runaudit-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage, so that
    later writes to the tables it read cannot change it and a lost executor
    does not force recomputation from the sources."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_folder(df.sparkSession))
    return df.checkpoint(eager=True)


class TableStore:
    """Tables under one root folder, readable by ``runaudit.sources.tables``.

    With a ``sink``, new rows go to the tables there and ``root`` stays as it
    is; a read returns the rows of both.
    """

    def __init__(self, spark: SparkSession, root: str, sink: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sink = (sink or root).rstrip("/")

    def read(self, name: str, schema=None) -> DataFrame:
        rows = read_table(self.spark, self.root, name, schema)
        if self.sink == self.root:
            return rows
        return rows.unionByName(read_table(self.spark, self.sink, name, schema))

    def append(self, name: str, df: DataFrame, run_id: str | None = None) -> str:
        """Publish ``df`` as one partition of table ``name``; returns its id."""
        run_id = run_id or uuid.uuid4().hex
        (
            df.withColumn(RUN_ID, F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_ID)
            .parquet(table_path(self.sink, name))
        )
        return run_id

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """Only the rows one append published."""
        schema = f"{SCHEMAS[name]}, {RUN_ID} string"
        rows = self.spark.read.schema(schema).parquet(table_path(self.sink, name))
        return rows.where(F.col(RUN_ID) == run_id).drop(RUN_ID)

    def load_from(self, source_root: str, names: list[str] | None = None) -> None:
        """Copy tables from another folder (for example single Parquet files)
        into this store as its first partition."""
        for name in names or TABLES:
            self.append(name, read_table(self.spark, source_root, name), "initial")
