"""Reading the project's tables and locating the shared work folder.

Tables are Parquet datasets named after the table under a base folder. Work
that must be written (landed tables, exports, saved models, stream progress)
goes under the shared folder the cluster names in ``spark.checkpoint.dir``; the
library reads that setting and never changes it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

CASE_REPORTS = "case_reports"
CASE_FILE_LINES = "case_file_lines"
CATALOG_CODES = "catalog_codes"
KMODES_MODELS = "kmodes_models"
KMEANS_MODELS = "kmeans_models"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw case-report feed: all text columns plus ``loaded_at``."""
    return read_table(spark, base_dir, CASE_REPORTS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: segmenta writes its tables under the "
            "shared folder named there")
    return d.rstrip("/")


def work_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    """Output folder of ``job`` for the input tables under ``base_dir``.

    Keyed by a digest of the input folder so jobs over different inputs never
    share state.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/segmenta/{digest}/{job}"


def state_dir(spark: SparkSession, base_dir: str, table: str, job: str) -> str:
    """Lasting folder of a job that resumes where its last run over ``table`` ended.

    It is named after the oldest file of the table: files can be added to it, while a
    replaced table starts afresh.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(base_dir, table))
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length")).cast("string")).first()[0]
    return f"{work_dir(spark, base_dir, job)}/state-{hashlib.sha1(str(oldest).encode()).hexdigest()[:12]}"


def materialize(df: DataFrame, spark: SparkSession | None = None, partition_by=()) -> DataFrame:
    """Cut lineage by writing ``df`` once as a Parquet table in the shared
    checkpoint folder and reading it back: later passes read the columns they
    need from that table, and a lost executor never recomputes the input."""
    spark = spark or df.sparkSession
    path = f"{shared_dir(spark)}/segmenta-tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_collect(df: DataFrame, limit: int, what: str):
    """Collect a result that is small by construction, failing loudly if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is expected to be small")
    return rows


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
