"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Lineage is cut with ``DataFrame.checkpoint()``, which needs the Spark
    context's checkpoint directory; it is taken from the session setting.
    When neither is set, local mode gets a fresh scratch folder; on a cluster
    ``RuntimeError`` is raised, because a machine-local folder would not
    survive the loss of an executor there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running infosets jobs"
            )
        # In local mode every executor runs on this machine, so a fresh scratch folder is shared by all.
        configured = tempfile.mkdtemp(prefix="infosets-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's output."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/infosets-out/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and drop its lineage.

    Used for the small state frames carried between mining rounds, so that a
    lost executor recomputes from the checkpoint rather than from round one.
    """
    shared_folder(df.sparkSession)
    # Persist first: the checkpoint job then reads the cached rows instead of
    # computing the whole plan a second time.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def materialize_small(df: DataFrame, bound: int) -> DataFrame:
    """Cut the lineage of a table expected to be small.

    When it has at most ``bound`` rows (checked with a bounded count) the rows
    become a local relation; otherwise the table is checkpointed to the shared
    folder like any other.
    """
    rows = df.limit(bound + 1).toArrow()
    return local_table(df, rows) if rows.num_rows <= bound else cut_lineage(df)


def local_table(df: DataFrame, rows: pa.Table) -> DataFrame:
    """The collected rows of ``df`` as a table that is part of later plans, so that reading it starts no job."""
    return df.sparkSession.createDataFrame(rows, df.schema)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def committed_rows(spark: SparkSession, path: str) -> list[dict]:
    """The rows of a small commit log ordered by ``seq``; none where nothing was committed yet.

    Only a missing folder counts as that; a log that cannot be read raises its error.
    """
    try:
        rows = spark.read.parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return sorted((r.asDict() for r in rows), key=lambda r: r["seq"])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the cluster has cores.

    Large inputs arrive in many files and are left alone; a small file with a
    single row group would otherwise put all text processing in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
