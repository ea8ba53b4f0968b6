"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txvigil.session import fresh_dir
from txvigil.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The folder's documents, by default their id and whole text."""
    return spark.read.parquet(table_path(folder, "documents")).select(*(columns or ("doc_id", "text")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before to run again.  The folder belongs to
    the cluster's working space and is left there for the lazy result.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, keys: list[str], order: list[str], name: str, together: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """Add ``name``: a gapless rank from 0 within each combination of ``keys``
    (which hold no null).

    Rows are ranked inside buckets first, and each bucket then starts where the
    one before it ended, so that a key with a large share of all rows is ranked
    by many tasks.  Rows equal in ``together`` (by default: in ``order``) share
    a bucket.  Rows equal in ``order`` are interchangeable.  The table of bucket
    starts has at most ``buckets`` rows for each key.
    """
    part = df.withColumn("_bucket", F.pmod(F.xxhash64(*(together or order)), F.lit(buckets)).cast("int"))
    counts = part.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = part.withColumn("_inside", F.row_number().over(inside) - 1)
    return rows.join(starts, [*keys, "_bucket"]).select(*df.columns, (F.col("_start") + F.col("_inside")).alias(name))


def bound_batches(spark: SparkSession, size: str = "2m") -> None:
    """From now on, hand rows to the session's Python workers in batches of about
    ``size``.  By default a batch has up to 64 MB, and each worker and its executor
    keep copies of it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that their ``text`` column holds about ``max_bytes``
    at most; one longer text makes a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)


class HashFilter:
    """A bitmap of 64-bit hashes, small enough for every task.

    A hash that was put in is always found; others are found by chance, the more
    the fuller the bitmap is.  It only spares work that an exact step would
    discard, so results do not depend on its size.  The bitmap has at most
    2 ** ``BITS`` bits and, with few hashes, about ``ROOM`` bits for each.
    """

    BITS = 27
    ROOM = 256

    def __init__(self, hashes: DataFrame, column: str):
        place = F.col(column).bitwiseAND((1 << self.BITS) - 1)
        rows = hashes.select(F.shiftright(place, 15).alias("page"), place.bitwiseAND((1 << 15) - 1).alias("bit"))
        pages = rows.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).persist()
        room = self.ROOM * (pages.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0)
        size = 1 << (self.BITS - 3)
        while size > 1024 and 8 * size > 2 * room:
            size //= 2
        # Pages are laid over each other before they are fetched, so few hashes are little to fetch.
        bits = np.zeros(max(size, 1 << 12), np.uint8)
        folded = pages.groupBy(F.col("page").bitwiseAND((len(bits) >> 12) - 1).alias("page")).agg(F.bitmap_or_agg("bits").alias("bits"))
        for r in folded.toLocalIterator():
            bits[r.page << 12 : (r.page + 1) << 12] = np.frombuffer(r.bits, np.uint8)
        pages.unpersist()
        while len(bits) > size:
            bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
        self.bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def column(self, name: str) -> Column:
        """Whether the hash in column ``name`` may have been put in."""

        @F.pandas_udf("boolean")
        def found(hashes: pd.Series) -> pd.Series:
            return pd.Series(self(hashes.to_numpy().view(np.uint64)))

        return found(name)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, equal only for rows with the same id and text, and
    ``_at``, the id to order by (a null id comes first)."""
    return docs.withColumns({"_row": F.xxhash64("doc_id", "text"), "_at": F.coalesce("doc_id", F.lit(-(2**63)))})


def join_marks(rows: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """Left join of wide ``rows`` with ``marks`` on a 64-bit hash.

    Only rows that may have marks are moved; the others are passed on where they
    were read.  ``marks`` is read twice and has each key once.
    """
    rows = rows.withColumn("_marked", HashFilter(marks, key).column(key))
    others = rows.where(~F.col("_marked"))
    moved = rows.where("_marked").join(marks.hint("shuffle_hash"), key, "left")
    return moved.unionByName(others, allowMissingColumns=True).drop("_marked")
