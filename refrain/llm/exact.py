"""Groups of identical texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.bitmaps import in_blocks, key_blocks
from refrain.llm.staging import staged


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """The row that stays of every group of identical texts.

    Texts are first grouped by a 128-bit hash.  Only texts whose hash occurs again are then grouped
    and joined by their bytes, so a hash collision never joins two different texts.  They are picked
    by a filter of fixed size, so other texts are not shuffled; the few that it lets through form
    groups of one.  Counts are combined before each shuffle, and the join may be split, so one text
    may hold any share of rows.

    A null text counts as an empty one.  ``keep`` names the id that stays: ``smallest`` or
    ``largest``.  Rows that share an id are separate rows of their group.

    Returns one row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.unhex(F.md5("text")))
    key = F.shiftrightunsigned(F.xxhash64("hash"), 40)  # 24 bits, so the filter never has more than 2 MB
    repeated = rows.groupBy("hash").count().where("count > 1").select(key.alias("key"))
    blocks = F.broadcast(staged(key_blocks(repeated, "key"), "repeated"))

    rows = rows.withColumn("key", key)
    single = (rows.join(blocks, in_blocks("key"), "left_anti")
              .select(id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                      F.sha2("text", 256).alias("text_sha256")))
    copies = rows.join(blocks, in_blocks("key"), "left_semi").select(id_col, "text")
    # Written before it is joined: Spark splits a text that very many rows share only where both sides of a join come
    # straight from a shuffle.
    groups = staged(copies.groupBy("text").agg(pick(id_col).alias("keep_id"), F.count("*").alias("group_size")), "copies")
    grouped = copies.join(groups, "text").select(
        id_col, "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    return single.unionByName(grouped).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
