"""Streams of visitors' rating edits.

``stream_rating_edits`` keeps, per (visitor, business), the winning edit:
latest ``edited_at``, ties by larger ``edit_id``. The state is a streaming
``max`` over (edited_at, edit_id, stars), which a redelivered or late edit
can never move backwards, so the result does not depend on arrival order or
micro-batch boundaries. Each micro-batch writes the keys it changed to the
delta sink; the current table is the latest delta per key.

``stream_edit_activity`` counts edits per business and event-time hour,
with redeliveries dropped within a three-day watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.columns import is_star_rating
from forkcast.session import new_output_dir, stream_path
from forkcast.streaming.sink import read_deltas, write_batch

EDIT_SCHEMA = ("edit_id bigint, visitor_key string, biz_key string, stars int, "
               "edited_at timestamp, received_at timestamp")


def edit_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the edit log as a stream. A backlog is one micro-batch unless
    ``files_per_trigger`` limits the files of each."""
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def rows_too_late(query) -> dict[int, int]:
    """Rows that a query's watermark has shut out, by micro-batch, as far as the query still reports them."""
    late: dict[int, int] = {}
    for p in query.recentProgress:
        n = sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"])
        late[p["batchId"]] = max(n, late.get(p["batchId"], 0))
    return late


def current_ratings_query(edits: DataFrame, out_dir: str):
    """Start the streaming query that maintains the winning edit per pair."""
    win = (edits.groupBy("visitor_key", "biz_key")
           .agg(F.max(F.struct("edited_at", "edit_id", "stars")).alias("w")))
    deltas = out_dir + "/deltas"

    def apply(batch: DataFrame, batch_id: int):
        write_batch(batch.select("visitor_key", "biz_key", "w"), deltas, batch_id)

    return (win.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", out_dir + "/checkpoint")
            .trigger(availableNow=True).start())


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-ratings table: latest state per pair, cleared pairs removed."""
    schema = ("visitor_key string, biz_key string, "
              "w struct<edited_at:timestamp,edit_id:bigint,stars:int>")
    d = read_deltas(spark, out_dir + "/deltas", schema)
    latest = d.groupBy("visitor_key", "biz_key").agg(F.max("w").alias("w"))
    return (latest.where(is_star_rating(F.col("w.stars")))
            .select("visitor_key", "biz_key", F.col("w.stars").alias("stars"),
                    F.col("w.edited_at").alias("edited_at"), F.col("w.edit_id").alias("edit_id")))


def stream_rating_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Apply the edit stream to a current-ratings table; rerunning with the same
    ``out_dir`` resumes from the checkpoint without repeating edits."""
    out = out_dir or new_output_dir(spark, "current_ratings")
    q = current_ratings_query(edit_stream(spark, source or stream_path(data_dir, "rating_edits")), out)
    q.awaitTermination()
    return current_ratings(spark, out)


def _note_late(spark: SparkSession, out_dir: str, late: dict[int, int]) -> None:
    """Stores how many rows came too late for each micro-batch, once per batch."""
    for batch_id, n in late.items():
        if n:
            write_batch(spark.createDataFrame([(n,)], "n long"), out_dir + "/late", batch_id)


def late_edits(spark: SparkSession, out_dir: str) -> dict[int, int]:
    """Edits that came too late, by micro-batch, over all runs into ``out_dir``."""
    return {r.batch_id: r.n for r in read_deltas(spark, out_dir + "/late", "n long").collect()}


def activity_query(edits: DataFrame, out_dir: str, lateness: str = "3 days"):
    """Hourly counts per business, redeliveries counted once, state bounded by the watermark.

    A query reports its latest micro-batches only, so each one stores the late
    rows of those before it. After the last one, ``_note_late`` stores its own.
    """
    running, spark = [], edits.sparkSession
    dedup = (edits.withWatermark("edited_at", lateness)
             .dropDuplicatesWithinWatermark(["edit_id"]))
    valid = is_star_rating(F.col("stars"))
    agg = (dedup.groupBy(F.window("edited_at", "1 hour").alias("win"), "biz_key")
           .agg(F.count(F.lit(1)).alias("n_edits"),
                F.size(F.collect_set("visitor_key")).cast("bigint").alias("n_visitors"),
                F.count_if(~valid).alias("n_clears"),
                F.sum(F.when(valid, F.col("stars"))).alias("_s"),
                F.count(F.when(valid, F.col("stars"))).alias("_c")))
    deltas = out_dir + "/deltas"

    def apply(batch: DataFrame, batch_id: int):
        write_batch(batch.select(F.col("win.start").alias("window_start"), "biz_key", "n_edits",
                                 "n_visitors", "n_clears", "_s", "_c"), deltas, batch_id)
        for query in running:
            _note_late(spark, out_dir, rows_too_late(query))

    running.append(agg.writeStream.outputMode("update").foreachBatch(apply)
                   .option("checkpointLocation", out_dir + "/checkpoint")
                   .trigger(availableNow=True).start())
    return running[0]


def edit_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("window_start timestamp, biz_key string, n_edits bigint, n_visitors bigint, "
              "n_clears bigint, _s bigint, _c bigint")
    d = read_deltas(spark, out_dir + "/deltas", schema)
    latest = (d.groupBy("window_start", "biz_key")
              .agg(F.max_by(F.struct("n_edits", "n_visitors", "n_clears", "_s", "_c"), "batch_id").alias("x")))
    return latest.select("window_start", "biz_key", F.col("x.n_edits").alias("n_edits"),
                         F.col("x.n_visitors").alias("n_visitors"), F.col("x.n_clears").alias("n_clears"),
                         F.when(F.col("x._c") > 0, F.col("x._s") / F.col("x._c")).alias("mean_stars"))


def stream_edit_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event-time edit counts per business from the edit stream.

    Edits count if they arrive within three days of the newest one. When files
    are read so far out of order that some come later still, the counts would
    be short of them: that is an error, in this run and in every later one into
    the same folder.
    """
    out = out_dir or new_output_dir(spark, "edit_activity")
    q = activity_query(edit_stream(spark, source or stream_path(data_dir, "rating_edits"), files_per_trigger), out)
    q.awaitTermination()
    _note_late(spark, out, rows_too_late(q))
    late = sum(late_edits(spark, out).values())
    if late:
        raise RuntimeError(f"{late} edits arrived too late to be counted in {out}; read the files in arrival order, "
                           "or the whole backlog as one micro-batch into a new folder")
    return edit_activity(spark, out)


# Reference SQL (DuckDB): the batch results the streams must equal.

STREAM_RATING_EDITS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, visitor_key, biz_key, stars, edited_at FROM rating_edits),
w AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY visitor_key, biz_key
                                                 ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT visitor_key, biz_key, stars, edited_at, edit_id FROM w WHERE stars BETWEEN 1 AND 5
"""

STREAM_EDIT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT edit_id, visitor_key, biz_key, stars, edited_at FROM rating_edits)
SELECT time_bucket(INTERVAL 1 HOUR, edited_at) AS window_start, biz_key, count(DISTINCT edit_id) AS n_edits,
       count(DISTINCT visitor_key) AS n_visitors,
       count(*) FILTER (WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5) AS n_clears,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars
FROM e GROUP BY ALL
"""
