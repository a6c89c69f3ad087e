"""Session settings and the shared folder that jobs write intermediate data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry; callers on a cluster size the
# partition counts for their data.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch tables written by this process.
_written: set[str] = set()


def build_session(master: str | None = None, app_name: str = "dwellspark", **conf: str) -> SparkSession:
    """Create or reuse a session with the job defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured a private temporary folder is
    created and registered; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="dwellspark-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input read in fewer partitions than the session's parallelism.

    Parsing pages and files is CPU-bound, so a table held in one or two large
    files would otherwise be parsed by as many tasks. An input that already
    comes in enough partitions, as a large table does, is left as it is, with
    no shuffle. Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def write_scratch(df: DataFrame, name: str = "stage") -> str:
    """Write ``df`` as a Parquet table under the checkpoint folder and return its path.

    Spark drops the shuffle files behind the table as soon as it is written, so a
    job of many steps needs disk for the shuffles of one step at a time.
    """
    conf = df.sparkSession.conf
    path = scratch_path(df.sparkSession, name)
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    _written.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a table that ``write_scratch`` wrote in this run, once nothing reads it any more."""
    if path not in _written:
        raise ValueError(f"not written by this run: {path}")
    _written.discard(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but runs the plan once (a
    reliable RDD checkpoint computes it a second time to save it) and stores
    compressed columns on the shared folder, so a lost executor loses
    nothing and later scans read only the columns they need.
    """
    return df.sparkSession.read.parquet(write_scratch(df, name))
