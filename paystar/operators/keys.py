"""Dense surrogate keys numbered 1..n in a sort order, without a single-task sort.

``row_number()`` over a window with no partition moves every row into one task.
Here the rows are range-partitioned on the sort key and sorted within each
partition; the result is checkpointed (to the cluster's checkpoint folder) so
that every later pass sees the same partitions.  Each row's position inside its
partition comes from ``monotonically_increasing_id``; a table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count) gives each partition's offset.  Keys are deterministic whenever the sort
key is unique, and rerunning on the same input gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names in ``spark.checkpoint.dir``.

    When none is set, a folder under the session's warehouse location is used,
    which on a cluster is shared storage."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session has no local SparkContext; the server's setting applies.
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def default_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def assign_keys(df: DataFrame, order_by: Sequence[Column | str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` (bigint) numbering the rows 1..n in ``order_by`` order.

    Rows equal on ``order_by`` get consecutive keys in an unspecified order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or default_partitions(spark)
    # A last tiebreaker spreads rows equal on the whole sort key (for example
    # many copies of one record) over partitions; such rows are interchangeable.
    tied = df.withColumn("_ktie", F.monotonically_increasing_id())
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col("_ktie")]
    ordered = tied.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).drop("_ktie")
    stable = ordered.checkpoint(eager=True)
    positioned = (stable
                  .withColumn("_kpart", F.spark_partition_id())
                  .withColumn("_kmid", F.monotonically_increasing_id()))
    counts = positioned.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_krows"))
    offsets = counts.withColumn(
        "_koffset",
        F.coalesce(F.sum("_krows").over(Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    local = F.col("_kmid") - F.shiftleft(F.col("_kpart").cast("long"), _LOCAL_BITS)
    return (positioned
            .join(F.broadcast(offsets.select("_kpart", "_koffset")), "_kpart")
            .withColumn(name, (F.col("_koffset") + local + 1).cast("long"))
            .drop("_kpart", "_kmid", "_koffset"))
