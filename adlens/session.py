"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running SparkContext, else from ``spark.checkpoint.dir``.
    Jobs that cut lineage or keep stream state need it.  Only a local-mode
    session without the setting gets a fresh folder of its own; on a cluster
    the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get(CHECKPOINT_CONF, None)
    if conf is None:
        try:
            conf = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            conf = None
    if not conf and sc.master.startswith("local"):
        # A single-machine session: its own disk is the whole cluster.
        import tempfile
        conf = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    if not conf:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster "
            "before running jobs that checkpoint"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/adlens-{name}-{uuid.uuid4().hex[:12]}"


def estimated_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of payload bytes: one parallel count and sum."""
    sizes = []
    for field in df.schema.fields:
        name = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(name), F.lit(0)))
        elif kind.startswith(("array<", "map<", "struct<")):
            sizes.append(F.coalesce(F.octet_length(F.to_json(name)), F.lit(0)))
        else:
            sizes.append(F.lit(16))
    width = sizes[0]
    for s in sizes[1:]:
        width = width + s
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width + 16).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


# Largest side that is broadcast after its size is checked.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 20_000_000


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(side, broadcast?)``: the side hinted for broadcast only when
    its measured size is within ``max_rows`` and ``max_bytes``; otherwise
    unchanged, so the join falls back to a shuffle join (with adaptive skew
    splitting)."""
    n, size = estimated_bytes(df)
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def join_back(rows: DataFrame, per_key: DataFrame, *keys: str, how: str = "inner", hot: bool = True) -> DataFrame:
    """Join rows with a table that was aggregated by the same keys.

    The aggregated side is already partitioned by the keys, and Spark would
    reuse that, which rules out splitting a skewed partition.  The added hash
    of the keys makes it shuffle both sides for the join, so adaptive
    execution can split a key that holds a large share of the rows.

    ``hot=False`` is for rows of which no key can hold a large share: the
    aggregated side then stays where it is, and only the rows are shuffled.
    """
    if not hot:
        return rows.join(per_key, [*keys], how)
    extra = F.xxhash64(*keys).alias("_h")
    return rows.select("*", extra).join(per_key.select("*", extra), [*keys, "_h"], how).drop("_h")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, the same for every session
    (``checkpoint_root`` is a subfolder that each session makes anew)."""
    return checkpoint_root(spark).rstrip("/").rpartition("/")[0]


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Suggested session settings for a job reading ``input_bytes``.

    Scan splits and shuffle partitions are sized so one task handles about
    ``partition_bytes``; adaptive execution then coalesces small partitions,
    splits skewed join partitions and turns joins with a small measured side
    into broadcasts; checkpoint files that are no longer referenced (each
    connected-components round writes one) are removed by Spark's cleaner.
    Apply them when building the session, not per query.
    """
    shuffle = max(8, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        # Larger generated methods are interpreted by the JVM; plain operators are faster.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # A JSON document that repeats a name is still a document; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Remove the per-round component checkpoints once they are unreachable.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
