"""Summary tables on plain Parquet, partitioned by day.

A summary table lives in one folder, partitioned by ``day_ms`` (the epoch
millisecond of the row's ``day``; an integer keeps partition values exact and
independent of any time zone).  A run rewrites only the partitions of the
days it touched, with ``partitionOverwriteMode=dynamic``; other days are
never read or written.

Before a partition is replaced, the merged rows are first written to a
staging folder under the session's shared work folder, so the final write
reads nothing from the table it overwrites, and a lost executor only means
Spark recomputes from the staged files.  The merge itself is idempotent:
rerunning a day, or rerunning it after a stop, converges to the same table.

Plain Parquet has no transactions: assume one writer per table.  The swap
of a day's files inside Spark's commit is the only non-atomic step.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "day_ms"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  In
    local mode, when it is unset, a fresh local folder is made and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalflow-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_root(spark).rstrip('/')}/vitalflow/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    This cuts the lineage: later steps read the files instead of recomputing
    the plan, and can safely overwrite the plan's own inputs.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_partition(df: DataFrame, time_col: str = "day") -> DataFrame:
    return df.withColumn(PARTITION, F.unix_millis(F.col(time_col)))


def table_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.LongType())])


def read_summary_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows with its partition column; empty when it does not exist."""
    full = table_schema(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def write_days(df: DataFrame, path: str) -> None:
    """Replace exactly the ``day_ms`` partitions present in ``df``."""
    (
        df.hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def create_table(df: DataFrame, path: str, time_col: str = "day") -> None:
    """Write a whole summary table (for example from a snapshot) partitioned by day."""
    data = df if PARTITION in df.columns else with_partition(df, time_col)
    # A day's rows go to few files, instead of every task writing a small file into
    # every day; adaptive execution splits large days and joins small ones.
    data.hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a small unpartitioned table whole (for example month rows)."""
    df.write.mode("overwrite").parquet(path)
