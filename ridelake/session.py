"""Session-level helpers: table paths, checkpoint and output locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.ridelake.output.dir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy parsing.

    A large input already scans as many partitions, and is returned as it
    is; a few small files scan as one or two tasks, which would leave most
    of the cluster idle, so they are redistributed round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from the session conf.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be shared
    storage. Only a local session without that setting gets a fresh
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so lineage cuts survive executor loss"
        )
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder where published tables live.

    ``spark.ridelake.output.dir`` wins; otherwise the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if is_local(spark) and "://" not in root:
        os.makedirs(root, exist_ok=True)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where a result must be computed exactly once (ids derived from
    physical partitioning) or where a long lineage would be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Target bytes per task for shuffles on a cluster.
PARTITION_BYTES = 128 * 1024 * 1024

# Stored bookings take some 20 bytes a row, parsed ones over ten times that, so a scan task gets less than a shuffle task.
SCAN_BYTES = 16 * 1024 * 1024


def limit_scans(spark: SparkSession, most: int = SCAN_BYTES) -> None:
    """Lower the session's limit for what a task scans to ``most`` bytes, unless it is lower already."""
    key = "spark.sql.files.maxPartitionBytes"
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key)) > most:
        spark.conf.set(key, str(most))


def widen_shuffles(df: DataFrame) -> None:
    """Raise the session's shuffle partitions to the number of tasks that scan ``df``, unless there are more already.

    A fixed number would let each task grow with the table. Spark joins partitions that turn out small.
    """
    key, scans = "spark.sql.shuffle.partitions", df.rdd.getNumPartitions()
    if int(df.sparkSession.conf.get(key)) < scans:
        df.sparkSession.conf.set(key, str(scans))


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def cluster_settings(total_input_bytes: int, expansion: float = 3.0) -> dict[str, str]:
    """Session settings for a large run over ``total_input_bytes`` of input.

    Shuffle partitions are sized so each holds about ``PARTITION_BYTES`` of
    shuffled data (parsed rows are ``expansion`` times the compressed input);
    AQE coalesces small partitions, splits skewed join partitions and turns
    joins with a small measured side into broadcasts; stream state lives in
    RocksDB so it can exceed executor memory.
    """
    shuffle = max(200, int(total_input_bytes * expansion // PARTITION_BYTES) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings that the session does not set already.

    The state store provider can only change before a stream first starts.
    """
    for key, value in settings.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
