"""Mixing sources to target weights by capped water-filling.

Each source gets its weight's share of the words, but no more than a maximum
number of epochs over its own text. What the capped sources leave over goes
to the others in proportion to their weights, until no source is above its
cap. The targets are met by whole repetitions of every document, and one more
repetition of a seeded part of them. Only DataFrame operations are used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 12
_ADDED = ["size", "source_size", "target", "repeats", "taken"]


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def number_sources(sources: DataFrame) -> DataFrame:
    """Adds place, from 0, in code-point order of the source, null last.

    Sources are range-partitioned and numbered inside each partition; a table
    with a row per partition supplies the offsets.
    """
    order = F.col("source").asc_nulls_last()
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = sources.repartitionByRange(parts, order).sortWithinPartitions(order)
    rows = (ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
            .withColumn("_part", F.shiftright("_row", 33)))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("_part", (before - F.col("_first")).alias("_shift")))  # a row per partition
    return (rows.join(offsets, "_part").withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds target to (source_size, weight): least(cap, level x weight), where
    the level is raised until the targets sum to all words.

    Every pass is one aggregate over the sources: those whose cap lies below
    the level are clamped, and the rest share what remains.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = float(total or 0) / weights if weights else 0.0
    while total:
        clamped = cap < F.col("weight") * F.lit(level)
        held, free = sources.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("weight")))).first()
        raised = (total - (held or 0.0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0,
                seed: int = 17, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with size, source_size, target, repeats and taken.

    ``weights`` are dealt to the sources in code-point order, over and over.
    repeats says how often the mix takes a document; taken is repeats x size.
    A null source is a source of its own, and comes last. Null and empty texts
    have size 0. Rows equal in key and text are drawn together. Columns of
    these five names are replaced. ``max_epochs`` is at least 1.
    """
    shared_dir(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = (docs.select(F.col(source).alias("source"), draw.alias("draw"), word_count(text).alias("size"))
            .withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS)).checkpoint())
    sources = number_sources(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    sources = fill_targets(sources.withColumn("weight", weight), max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0))
    sources = (sources.withColumn("whole", whole)
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))

    # The extra repetition takes documents in the order of their draw, up to the
    # words that are left. The bucket in which they run out is found from bucket
    # sums, so only that bucket's rows are put in order.
    def before(*order: str):
        # Rows that tie count as one.
        return Window.partitionBy("s").orderBy(*order).rangeBetween(Window.unboundedPreceding, -1)

    held = sources.select(F.col("source").alias("s"), "part", "whole", "target", "source_size")
    sums = rows.groupBy(F.col("source").alias("s"), "bucket").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("earlier", F.coalesce(F.sum("words").over(before("bucket")), F.lit(0)))
    last = (sums.join(held.select(F.col("s").alias("h"), "part"), F.col("s").eqNullSafe(F.col("h")))
            .where("earlier <= part and part < earlier + words")
            .select("s", "bucket", (F.col("part") - F.col("earlier")).alias("left")))
    inside = (rows.withColumnRenamed("bucket", "b")
              .join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("b") == F.col("bucket"))))
    tied = inside.groupBy("s", "draw").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    running = Window.partitionBy("s").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (tied.withColumn("middle", F.sum("words").over(running) - F.col("words") / 2)
           .groupBy("s").agg(F.min(F.when(F.col("middle") > F.col("left"), F.col("draw"))).alias("stop"),
                             F.max("draw").alias("final")))
    # A source whose draws all fit in its last bucket stops right after it.
    cut = cut.select(F.col("s").alias("c"), F.coalesce("stop", F.col("final") + 1).alias("cut"))
    plan = held.join(cut, F.col("s").eqNullSafe(F.col("c")), "left").drop("c", "part").checkpoint()

    kept = [c for c in docs.columns if c.lower() not in _ADDED]
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(source).alias("source"),
                        draw.alias("draw"), word_count(text).alias("size"))
    repeats = F.col("whole") + F.coalesce(F.col("draw") < F.col("cut"), F.lit(False)).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select(*[F.col("doc").getField(c).alias(c) for c in kept], "size", "source_size", "target",
                    repeats.alias("repeats"), (repeats * F.col("size")).alias("taken")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as the mix takes it; the added columns are dropped."""
    copies = mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return copies.drop("_copy", *_ADDED)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target and taken."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "repeats")
