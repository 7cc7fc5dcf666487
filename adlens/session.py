"""Session helpers: shared checkpoint folder, unique work folders, stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since
    on a cluster a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master == "local" or master.startswith("local["):
        root = tempfile.mkdtemp(prefix="adlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder on shared storage"
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for this run's intermediate data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def stored_by(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Like :func:`stored`, dealt by ``key``, so that later joins and groups on it move none of these rows."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", work_folder(spark, purpose)).saveAsTable(name)
    dealt = spark.table(name)
    dealt.schema  # resolves the table, so that its name can go; the files stay
    spark.sql(f"DROP TABLE {name}")
    return dealt


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    For results that several steps of a job use: they are computed once, survive
    lost executors, and adaptive execution can split their large keys in joins.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
