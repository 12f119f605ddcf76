"""Rating tables: dictionaries, encoding, activity filters and edits.

Activity counts are grouped aggregates joined back to the ratings (semi
joins), never windows over a hot key, so a business that holds a large share
of the ratings is split by adaptive execution instead of filling one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.columns import is_star_rating
from forkcast.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def build_dictionary(df: DataFrame, key: str, n_partitions: int | None = None) -> DataFrame:
    """Dense ids from 0 by descending row count, ties by ascending key.

    Distributed: the key counts are range-partitioned in id order and
    checkpointed, each row takes its position inside its partition, and a
    table with one row per partition supplies the offsets. No step gathers
    the labels in one task or on the driver. Returns (key, id, n).
    """
    spark = df.sparkSession
    shared_dir(spark)
    counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("key").asc()]
    parts = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .checkpoint(eager=True))
    indexed = ranged.withColumn("_mid", F.monotonically_increasing_id())
    indexed = (indexed.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return (indexed.join(F.broadcast(offsets), "_part")
            .select("key", (F.col("_offset") + F.col("_local")).cast("int").alias("id"), "n"))


def encode_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame,
                   user_col: str = "user_key", item_col: str = "biz_key", rating_col: str = "stars",
                   keep: list[str] | None = None) -> DataFrame:
    """Replace string keys with dictionary ids: int user, int item, byte rating."""
    u = users.select(F.col("key").alias("_uk"), F.col("id").alias("_uid"))
    i = items.select(F.col("key").alias("_ik"), F.col("id").alias("_iid"))
    out = (ratings.join(i, F.col(item_col) == F.col("_ik"))
           .join(u, F.col(user_col) == F.col("_uk")))
    return out.select(*(keep or []), F.col("_uid").alias("user_id"), F.col("_iid").alias("item_id"),
                      F.col(rating_col).cast("tinyint").alias("rating"))


def entity_counts(ratings: DataFrame, key: str, name: str = "n_ratings") -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def filter_active(ratings: DataFrame, key: str, more_than: int) -> DataFrame:
    """Ratings of entities with strictly more than ``more_than`` ratings."""
    active = entity_counts(ratings, key).where(F.col("n_ratings") > more_than).select(key)
    return ratings.join(active, key, "left_semi")


def filter_support(ratings: DataFrame, user_gt: int, item_gt: int,
                   user_col: str = "user_key", item_col: str = "biz_key") -> DataFrame:
    """Ratings whose user and item both pass their thresholds, both counted
    on the unfiltered input (one pass, not an iterated core)."""
    users = entity_counts(ratings, user_col).where(F.col("n_ratings") > user_gt).select(user_col)
    items = entity_counts(ratings, item_col).where(F.col("n_ratings") > item_gt).select(item_col)
    return ratings.join(items, item_col, "left_semi").join(users, user_col, "left_semi")


def with_capped_counts(ratings: DataFrame, cap: int = 11, user_col: str = "user_key",
                       item_col: str = "biz_key") -> DataFrame:
    """Adds user_cap and item_cap: rating counts of the row's user and item, capped."""
    uc = entity_counts(ratings, user_col, "_un")
    ic = entity_counts(ratings, item_col, "_in")
    return (ratings.join(ic, item_col).join(uc, user_col)
            .withColumn("user_cap", F.least(F.col("_un"), F.lit(cap)).cast("int"))
            .withColumn("item_cap", F.least(F.col("_in"), F.lit(cap)).cast("int"))
            .drop("_un", "_in"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per (visitor, business) the winning edit: latest edited_at, ties by larger edit_id.

    Redelivered copies of an edit collapse on their own, since a maximum
    is unchanged by repeats.
    """
    win = F.max(F.struct("edited_at", "edit_id", "stars"))
    return (edits.groupBy("visitor_key", "biz_key").agg(win.alias("w"))
            .select("visitor_key", "biz_key", F.col("w.stars").alias("stars"),
                    F.col("w.edited_at").alias("edited_at"), F.col("w.edit_id").alias("edit_id")))


def apply_edits(ratings: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge winning edits into (user_key, biz_key, stars).

    A winning rating of 1 to 5 inserts or replaces the pair, any other value
    deletes it. Adds source ('pages' or 'edits'). Applying the same edits
    again changes nothing.
    """
    win = (latest_edits(edits)
           .select(F.col("visitor_key").alias("user_key"), "biz_key",
                   F.col("stars").alias("_es"), F.lit(True).alias("_edited")))
    base = ratings.select("user_key", "biz_key", "stars", F.lit("pages").alias("_src"))
    merged = base.join(win, ["user_key", "biz_key"], "full")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    return (merged
            .where(~edited | is_star_rating(F.col("_es")))
            .select("user_key", "biz_key",
                    F.when(edited, F.col("_es")).otherwise(F.col("stars")).cast("int").alias("stars"),
                    F.when(edited, F.lit("edits")).otherwise(F.col("_src")).alias("source")))
