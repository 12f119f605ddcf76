"""Whole-file documents: region-code objects, label dictionaries and page archives.

Each reader parses on the executors: a region object is one JSON document
exploded to rows, and a label file is split into lines whose zero-based
position is the id. Large dictionaries should stay Parquet tables (key, id);
the text form exists for exchange with tools that expect one label per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.tables import append_parquet


def read_region_codes(spark: SparkSession, path: str) -> DataFrame:
    """(region, code, position) rows from a JSON object mapping regions to code lists."""
    doc = spark.read.text(path, wholetext=True)
    regions = doc.select(F.explode(F.from_json("value", "map<string, array<string>>")).alias("region", "codes"))
    return (regions.select("region", F.posexplode("codes").alias("pos", "code"))
            .select("region", "code", (F.col("pos") + 1).cast("int").alias("position")))


def region_codes_document(rows: DataFrame, region_col: str = "area", code_col: str = "zip_code") -> DataFrame:
    """One row holding the JSON object {region: sorted distinct codes}; one entry per region."""
    lists = rows.groupBy(region_col).agg(F.sort_array(F.collect_set(code_col)).alias("codes"))
    return lists.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct(F.col(region_col), F.col("codes")))))).alias("value"))


def write_region_codes(rows: DataFrame, path: str, region_col: str = "area", code_col: str = "zip_code") -> str:
    region_codes_document(rows, region_col, code_col).coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_labels(dictionary: DataFrame, path: str) -> str:
    """Export a (key, id) dictionary as text, one label per line in id order.

    Ids are dense from 0, so line n holds the label of id n.
    """
    dictionary.orderBy("id").select(F.col("key").alias("value")).coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """(key, id) from a label file: trimmed lines, id = zero-based line number."""
    doc = spark.read.text(path, wholetext=True)
    lines = doc.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("id", "key"))
    return lines.select(F.trim("key").alias("key"), F.col("id").cast("int").alias("id"))


def append_pages(pages: DataFrame, archive: str) -> DataFrame:
    """Append stored pages to the archive table and scan it back."""
    append_parquet(pages, archive)
    return pages.sparkSession.read.parquet(archive)
