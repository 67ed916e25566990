"""Spread documents over shards of nearly equal bytes, equal texts together.

Longest-processing-time scheduling: the groups that must stay together are
taken by falling size, and each goes to the shard with the fewest bytes so
far, which a heap keeps at hand.

A corpus has far more groups than one machine can schedule.  Only groups above
a small share of a shard are scheduled one by one; their number is bounded by
that share.  All smaller groups are dealt into a fixed number of buckets by
hash, and each bucket is scheduled as one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventlens.llm.scratch import written


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of every item, by falling size to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for item in sorted(sizes, key=lambda item: (-sizes[item], item)):
        load, shard = heapq.heappop(heap)
        out[item] = shard
        heapq.heappush(heap, (load + sizes[item], shard))
    return out


def assign_shards(documents: DataFrame, shards: int = 24, parts_per_shard: int = 200) -> DataFrame:
    """Shard and place of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` from 0 to ``shards`` - 1, and ``slot``, which numbers the rows of a
    shard from 0 without gaps.  Groups larger than 1 / ``parts_per_shard`` of a
    shard are scheduled one by one, so a shard's bytes differ from another's by
    about that share, unless one group of equal texts is larger than a shard:
    it stays together, and its shard is the largest.

    A null text is empty, and a null ``doc_id`` stays null.  Repeated rows get a
    slot each.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = written(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text).cast("long") + 8).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "sizes",
    )
    total = slim.agg(F.sum("size"), F.count("*")).first()
    parts = shards * parts_per_shard
    large = (total[0] or 0) / parts

    groups = slim.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    # Buckets are numbered from 0; a large group has its own item, named by its key.
    single = written(groups.where(F.col("bytes") >= large).select("text_key", "bytes"), "large_groups")
    rest = slim.join(F.broadcast(single.select("text_key")), "text_key", "left_anti")
    buckets = rest.groupBy(F.pmod("text_key", F.lit(parts)).alias("bucket")).agg(F.sum("size").alias("bytes"))
    # At most ``parts`` of each kind, whatever the corpus.
    large_groups = [(row.text_key, row.bytes) for row in single.collect()]
    items = {("bucket", row.bucket): row.bytes for row in buckets.collect()}
    items |= {("group", key): size for key, size in large_groups}
    placed = schedule(items, shards)

    by_bucket = F.array(*[F.lit(placed.get(("bucket", b), 0)) for b in range(parts)])
    by_group = spark.createDataFrame(
        [(key, placed["group", key]) for key, _ in large_groups],
        T.StructType([T.StructField("text_key", T.LongType()), T.StructField("own_shard", T.IntegerType())]),
    )
    sharded = slim.join(F.broadcast(by_group), "text_key", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce("own_shard", by_bucket[F.pmod("text_key", F.lit(parts)).cast("int")]).alias("shard"),
    )
    return _numbered(sharded, total[1], shards)


def _numbered(sharded: DataFrame, rows: int, shards: int, stripe_rows: int = 50_000) -> DataFrame:
    """Number each shard's rows; a shard is cut into stripes so that no task numbers more than one of them."""
    stripes = max(1, -(-rows // (shards * stripe_rows)))
    striped = sharded.withColumn("stripe", F.pmod(F.xxhash64("doc_id"), F.lit(stripes)))
    before = Window.partitionBy("shard").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        striped.groupBy("shard", "stripe")
        .agg(F.count("*").alias("n"))
        .select("shard", "stripe", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    within = Window.partitionBy("shard", "stripe").orderBy("doc_id", "text_crc32")
    return (
        striped.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "stripe"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )
