"""Session settings the warehouse jobs rely on.

Jobs read the checkpoint folder from the session (``spark.checkpoint.dir``);
on a cluster it must name shared storage.  :func:`recommended_conf` lists the
settings the jobs were tuned with: adaptive execution with skew-join splitting,
so a hot customer, product or store id is split across tasks at run time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings the warehouse jobs were tuned with.  None is required for
#: correctness; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``SparkContext.getCheckpointDir()`` or, failing that,
    the ``spark.checkpoint.dir`` setting.  On a cluster nothing is invented:
    only the operator knows which storage is shared, so an unset folder is an
    error.  A single-machine (``local``) session without one gets a fresh
    folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="kirana-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished.

    Spark moves files into place one by one and marks the folder last, so a folder
    that can be read may still be incomplete.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(files.exists(place) and files.getFileStatus(place).isFile())


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where later steps depend on the physical partitioning of a result
    (positional surrogate keys), so a lost executor cannot make a recomputed
    partition disagree with the rest.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
