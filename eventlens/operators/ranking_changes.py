"""Change log of a ranking that is updated batch by batch.

Counts only grow, so a key that is among a window's top n after some batch was
also among the top n of the keys which the batch that last counted it counted.
That leaves n keys for each batch and window, however many there are in all.
Only those are followed from batch to batch, with all windows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n


def ranking_changes(counts: DataFrame, key: str, n: int, batch: str = "batch_id") -> DataFrame:
    """Rows that entered and left the top ``n`` of each window with each batch.

    ``counts`` holds ``window_end``, ``key``, ``batch`` and ``cnt``, what the
    batch added to the key's count in the window.  After a batch a window ranks
    by all counts so far, ties to the smaller key.  Returns ``batch, is_insert,
    key, icount, window_end, row_num``.  A key that stays with a new count or
    rank leaves with its old row and enters with its new one.
    """
    added = counts.groupBy("window_end", key, batch).agg(F.sum("cnt").alias("cnt")).filter("cnt > 0")
    of_key = Window.partitionBy("window_end", key).orderBy(batch)
    so_far = added.withColumn("icount", F.sum("cnt").over(of_key))
    order = [F.desc("icount"), F.asc(key)]
    followed = top_n(so_far, ["window_end", batch], order, n).select("window_end", key).distinct()

    # Every followed key at every batch that touched its window.
    touched = added.select("window_end", batch).distinct()
    touched = touched.withColumn("_next", F.lead(batch).over(Window.partitionBy("window_end").orderBy(batch)))
    steps = followed.join(touched, "window_end").join(added, ["window_end", key, batch], "left")
    standing = steps.withColumn("icount", F.sum("cnt").over(of_key)).filter("icount is not null")
    ranked = top_n(standing, ["window_end", batch], order, n, "row_num", "bigint")

    # A row enters with its batch and leaves with the next one, unless that has the same row.
    moves = F.array(
        F.struct(F.col(batch).alias(batch), F.lit(1).alias("move")),
        F.struct(F.col("_next").alias(batch), F.lit(-1).alias("move")),
    )
    row = [key, "icount", "window_end", "row_num"]
    net = ranked.select(*row, F.inline(moves)).filter(F.col(batch).isNotNull())
    net = net.groupBy(batch, *row).agg(F.sum("move").alias("move")).filter("move <> 0")
    return net.select(batch, (F.col("move") > 0).alias("is_insert"), *row)
