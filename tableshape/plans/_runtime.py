"""Where jobs started from a named query keep their output."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bytes of input per task for explicitly partitioned shuffles.
DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``)."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/tableshape-runs/{job}-{uuid.uuid4().hex}"


def input_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``; 0 for rows that come from no file."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < 2 ** 62 else 0


def partitions_for(df: DataFrame, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> int:
    """How many partitions an explicit repartition of ``df`` should use.

    One per ``partition_bytes`` of the optimizer's size estimate (for a file scan, the
    bytes on disk), and never fewer than the session's shuffle partitions. Adaptive
    execution can merge partitions that turn out small but cannot split a range, so an
    explicit repartition must be sized from the data.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, math.ceil(input_bytes(df) / partition_bytes))
