"""Extracting ratings from review pages as they are appended to the archive.

Each micro-batch parses its pages once, quarantines the pages the audit
flags, and writes per (user, business) the highest stars and the number of
extracted rows it saw. The rating table is the merge of all committed
batches: the maximum of the maxima and the sum of the counts. The sink
applies each batch exactly once, so the result does not depend on where
the micro-batches start and end, and a restart neither loses nor repeats
pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.pages import extract_ratings, flagged_pages, parsed_pages, shipped
from forkcast.session import new_output_dir, stream_path
from forkcast.sources.derived import small_batches
from forkcast.streaming.sink import read_deltas, write_batch

PAGE_SCHEMA = "biz_key string, page double, num_pages int, html string, fetched_at timestamp"


def stream_page_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep a deduplicated (user_key, biz_key) rating table current from a page stream.

    A micro-batch takes up to ``files_per_trigger`` new files; by default four per core,
    so that every core has pages to read.
    """
    files_per_trigger = files_per_trigger or 4 * spark.sparkContext.defaultParallelism
    out = out_dir or new_output_dir(spark, "streamed_page_ratings")
    stream = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source or stream_path(data_dir, "review_pages")))
    deltas, quarantine = out + "/deltas", out + "/quarantine"

    def apply(batch: DataFrame, batch_id: int):
        with small_batches(batch.sparkSession):
            parsed = parsed_pages(batch).cache()
            flagged = shipped(flagged_pages(parsed).select("biz_key", "page", "fetched_at"))
        write_batch(batch.join(flagged, ["biz_key", "page", "fetched_at"], "left_semi"), quarantine, batch_id)
        per_pair = (extract_ratings(parsed).where(F.col("user_key").isNotNull())
                    .groupBy("user_key", "biz_key")
                    .agg(F.max("stars").alias("stars"), F.count(F.lit(1)).alias("n_seen")))
        write_batch(per_pair, deltas, batch_id)
        parsed.unpersist()

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", out + "/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    d = read_deltas(spark, deltas, "user_key string, biz_key string, stars int, n_seen bigint")
    return (d.groupBy("user_key", "biz_key")
            .agg(F.max("stars").cast("int").alias("stars"), F.sum("n_seen").cast("bigint").alias("n_seen")))


# Reference SQL (DuckDB) over the view raw_page_ratings: the batch result.

STREAM_PAGE_RATINGS_SQL = """
SELECT user_key, biz_key, max(stars)::INT AS stars, count(*) AS n_seen FROM raw_page_ratings
WHERE user_key IS NOT NULL GROUP BY user_key, biz_key
"""
