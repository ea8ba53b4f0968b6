"""Session helpers shared by the jobs.

The jobs read and write only under paths they are given or under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  A local
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest registry-like side the jobs broadcast without a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 200_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: message times carry no zone and are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (session conf, then the
    SparkContext).  Only a local-mode session may fall back to a fresh
    temporary folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="txvigil-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Rows and the bytes of their text are counted first; above a bound the
    frame is returned unchanged and the planner shuffles both sides instead.
    """
    size = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    return F.broadcast(df) if size.n <= max_rows and (size.bytes or 0) <= max_bytes else df
