"""Session helpers: table lookup, the shared work folder and lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or exports put them
    below this folder, so that the files outlive any one executor.  Only a local
    session, whose driver and tasks share one machine, falls back to a temporary
    folder; on a cluster that would lose parts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-work-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job``'s output for ``data_dir``: every run replaces the same copy."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{tag}"


def read_existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and return it as read back.

    Later steps then read the stored columns they need instead of repeating the
    work, and a lost executor costs no more than the tasks it was running.
    """
    path = work_path(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
