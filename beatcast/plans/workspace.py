"""Where jobs write their tables.

Jobs write every table they produce under one shared folder, taken from the session:

1. ``spark.beatcast.workDir`` if set;
2. else the checkpoint folder of the Spark context (``spark.checkpoint.dir``), which a
   cluster points at shared storage;
3. else, only when Spark runs in local mode, a fresh folder under the system temporary
   folder, which also becomes the checkpoint folder.

On a cluster without either setting a job fails rather than write to a machine-local
folder that other executors cannot see.

Inside it, each data folder gets its own subfolder (named by a hash of its path), so
several data sets never overwrite each other. Writes replace the previous table; the
jobs then read the written table back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.beatcast.workDir"

# Version of the stored table layout; a new layout gets new folders instead of reading
# state written in an older one.
LAYOUT_VERSION = "v4"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.beatcast.workDir) to a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="beatcast-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def data_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_location(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    return f"{work_root(spark)}/beatcast-{LAYOUT_VERSION}/{data_key(data_dir)}/{job}/{table}"


def save_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        # Replace the whole table even where a session defaults to dynamic overwrite.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_job_table(
    df: DataFrame,
    data_dir: str,
    job: str,
    table: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    return save_table(df, table_location(df.sparkSession, data_dir, job, table), partition_by)
