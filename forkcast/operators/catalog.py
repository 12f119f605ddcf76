"""Catalog records: deduplication, search responses and postal codes.

Search responses are parsed with a declared JSON schema (``from_json``), so
no inference pass runs over the bodies. A body counts as parsed only when it
is a JSON object (``json_object_keys`` is NULL for anything else).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.columns import pick_first

CATEGORY = T.StructType([T.StructField("alias", T.StringType()), T.StructField("title", T.StringType())])
LOCATION = T.StructType([
    T.StructField("address1", T.StringType()), T.StructField("address2", T.StringType()),
    T.StructField("address3", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip_code", T.StringType()),
    T.StructField("display_address", T.ArrayType(T.StringType())),
])
COORDINATES = T.StructType([T.StructField("latitude", T.DoubleType()),
                            T.StructField("longitude", T.DoubleType())])
BUSINESS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("image_url", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("review_count", T.LongType()),
    T.StructField("price", T.StringType()), T.StructField("categories", T.ArrayType(CATEGORY)),
    T.StructField("location", LOCATION), T.StructField("coordinates", COORDINATES),
])
SEARCH_BODY = T.StructType([
    T.StructField("businesses", T.ArrayType(BUSINESS)),
    T.StructField("total", T.LongType()),
    T.StructField("error", T.StructType([T.StructField("code", T.StringType()),
                                         T.StructField("description", T.StringType())])),
])


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """One record per business key: the latest fetch, ties by larger
    review_count, then smaller url; with the number of copies seen."""
    first = pick_first(catalog, ["biz_key"], [("fetched_at", "desc"), ("review_count", "desc"), ("url", "asc")])
    copies = catalog.groupBy("biz_key").agg(F.count(F.lit(1)).alias("n_copies"))
    return first.join(copies, "biz_key")


def flat_catalog(deduped: DataFrame) -> DataFrame:
    """Flat view of deduplicated records used by reports."""
    return deduped.select(
        "biz_key", "name", "url", "rating", "review_count",
        F.col("location.city").alias("city"), F.col("location.state").alias("state"),
        F.col("location.zip_code").alias("zip_code"),
        F.coalesce(F.size("categories"), F.lit(0)).cast("int").alias("n_categories"),
        "n_copies", "fetched_at",
    )


def dedup_report(df: DataFrame, key: str) -> DataFrame:
    """Rows, rows after removing exact copies, and distinct keys."""
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    n_keys = df.agg(F.count_distinct(key).alias("n_keys"))
    return n_rows.crossJoin(n_distinct).crossJoin(n_keys)


def lookup_by_name(catalog: DataFrame, name: str) -> DataFrame:
    """Records whose name equals ``name`` exactly (no trimming or folding)."""
    return catalog.where(F.col("name") == F.lit(name))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is a JSON object holding a businesses array."""
    body = F.from_json(F.col("body"), SEARCH_BODY)
    return (responses
            .where((F.col("status") == 200) & F.json_object_keys(F.col("body")).isNotNull())
            .withColumn("parsed", body)
            .where(F.col("parsed.businesses").isNotNull()))


def response_candidates(responses: DataFrame) -> DataFrame:
    """Every business element of every usable response, with its position."""
    return (parsed_responses(responses)
            .select("location", "page", "fetched_at",
                    F.posexplode("parsed.businesses").alias("pos", "b")))


def new_catalog_records(responses: DataFrame, known: DataFrame) -> DataFrame:
    """One nested catalog record per business id not already known.

    The copy kept comes from the latest response, ties by smaller location,
    then page, then array position. Known keys are removed with an anti
    join instead of a collected list.
    """
    cand = (response_candidates(responses).where(F.col("b.id").isNotNull())
            .withColumn("_id", F.col("b.id")))
    chosen = pick_first(cand, ["_id"], [("fetched_at", "desc"), ("location", "asc"), ("page", "asc"),
                                        ("pos", "asc")])
    records = chosen.select(
        F.col("b.id").alias("biz_key"), F.col("b.name").alias("name"), F.col("b.url").alias("url"),
        F.col("b.image_url").alias("image_url"), F.col("b.rating").alias("rating"),
        F.col("b.review_count").alias("review_count"), F.col("b.price").alias("price"),
        F.col("b.categories").alias("categories"), F.col("b.location").alias("location"),
        F.col("b.coordinates").alias("coordinates"), F.col("location").alias("source_location"),
        "fetched_at")
    return records.join(known.select("biz_key").distinct(), "biz_key", "left_anti")


def flat_new_records(records: DataFrame) -> DataFrame:
    return records.select(
        "biz_key", "name", "url", "rating", "review_count",
        F.col("location.city").alias("city"), F.col("location.state").alias("state"),
        F.col("location.zip_code").alias("zip_code"),
        F.coalesce(F.size("categories"), F.lit(0)).cast("int").alias("n_categories"),
        "source_location", "fetched_at")


def response_zip_counts(responses: DataFrame) -> DataFrame:
    """Businesses per postal code in each distinct successful response."""
    return (response_candidates(responses.distinct())
            .withColumn("zip_code", F.coalesce(F.col("b.location.zip_code"), F.lit("N/A")))
            .groupBy("location", "page", "fetched_at", "zip_code")
            .agg(F.count(F.lit(1)).alias("n_businesses")))


def pending_searches(responses: DataFrame, limit: int = 50) -> DataFrame:
    """Locations whose last stored page was full, with the next page to request."""
    pages = (parsed_responses(responses)
             .select("location", "page", "fetched_at", F.size("parsed.businesses").alias("size"))
             .groupBy("location", "page")
             .agg(F.max_by("size", "fetched_at").alias("size")))
    per_loc = (pages.groupBy("location")
               .agg(F.max("page").alias("last_page"), F.max_by("size", "page").alias("last_size"),
                    F.sum("size").alias("n_fetched")))
    return (per_loc.where(F.col("last_size") == limit)
            .select("location", (F.col("last_page") + 1).cast("int").alias("next_page"),
                    (F.lit(limit) * (F.col("last_page") + 1)).cast("int").alias("offset"),
                    F.col("n_fetched").cast("bigint").alias("n_fetched")))


def open_searches(area_codes: DataFrame, responses: DataFrame, catalog: DataFrame, limit: int = 50) -> DataFrame:
    """Locations whose search isn't finished: every listed postal code and every
    location searched so far, with the areas that list it and the next page.

    A search is finished when its last page wasn't full, when the location is
    unknown to the search service, or when the catalog holds its results
    though no response is stored. Of several copies of a page the latest counts.
    """
    listed = (area_codes.select("area", F.explode("zip_codes").alias("location")).where("location is not null")
              .groupBy("location").agg(F.array_sort(F.collect_set("area")).alias("areas")))
    last = (parsed_responses(responses)
            .select("location", F.struct("page", "fetched_at", F.size("parsed.businesses").alias("size")).alias("last"))
            .groupBy("location").agg(F.max("last").alias("last")))
    code = F.get_json_object("body", "$.error.code")
    unknown = responses.where((F.col("status") == 400) & (code == "LOCATION_NOT_FOUND")).select("location").distinct()
    searched = catalog.select(F.col("searched_zip").alias("location"), F.lit(True).alias("searched")).distinct()
    next_page = F.coalesce(F.col("last.page") + 1, F.lit(0)).cast("int")
    return (responses.select("location").distinct().join(listed, "location", "full")
            .join(unknown, "location", "left_anti").join(last, "location", "left").join(searched, "location", "left")
            .where((F.col("last.size") >= limit) | (F.col("last").isNull() & F.col("searched").isNull()))
            .select("location", F.coalesce("areas", F.array().cast("array<string>")).alias("areas"),
                    next_page.alias("next_page"), (next_page * limit).alias("offset")))


def region_code_rows(area_codes: DataFrame) -> DataFrame:
    """One row per listed postal code, with its 1-based position."""
    return (area_codes.select("area", F.posexplode("zip_codes").alias("pos", "zip_code"))
            .select("area", "zip_code", (F.col("pos") + 1).cast("int").alias("position")))


def canonical_values(df: DataFrame, column: str, area: Column, min_ratio: int = 3) -> DataFrame:
    """A replacement table for spelling variants of one column.

    First, values equal after lower-casing and dropping everything but
    letters and digits are one variant group, named by its most frequent
    spelling (ties by the smaller value). Then a group that is one letter, or
    two letters in the wrong order, away from another joins it if the other is
    at least ``min_ratio`` times as frequent, both overall and in the areas where
    most of the group's rows lie. So a typo is mended where the right name is at
    home, and places with similar names elsewhere stay apart. Rows with a null
    ``area`` are no evidence. Candidates meet in an equi-join on their area and
    what is left of their name without one letter. Returns (value, canonical)
    for the values that change.
    """
    placed = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value"), area.alias("area")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("norm", F.regexp_replace(F.lower("value"), r"[^\p{L}\p{N}]", "")))
    counts = placed.groupBy("value", "norm").agg(F.sum("n").alias("n"))
    groups = counts.groupBy("norm").agg(F.sum("n").alias("rows"),
                                        F.min_by("value", F.struct(-F.col("n"), "value")).alias("name"))
    local = (placed.where(F.col("area").isNotNull() & (F.length("norm") > 1))
             .groupBy("norm", "area").agg(F.sum("n").alias("n")))
    shorter = F.transform(F.sequence(F.lit(1), F.length("norm")),
                          lambda i: F.concat(F.col("norm").substr(F.lit(1), i - 1),
                                             F.col("norm").substr(i + 1, F.length("norm"))))
    keyed = local.withColumn("left", F.explode(F.array_distinct(F.array_append(shorter, F.col("norm")))))
    other = keyed.select("area", "left", F.col("norm").alias("other"), F.col("n").alias("other_n"))
    near = (keyed.join(other, ["area", "left"])
            .where((F.col("norm") != F.col("other")) & (F.col("other_n") >= min_ratio * F.col("n")))
            .select("norm", "other", "area", "n").distinct()
            .groupBy("norm", "other").agg(F.sum("n").alias("together")))
    targets = groups.select(F.col("norm").alias("other"), F.col("rows").alias("other_rows"), F.col("name").alias("target"))
    merged = (near.join(local.groupBy("norm").agg(F.sum("n").alias("placed")), "norm")
              .join(groups.select("norm", "rows"), "norm").join(targets, "other")
              .where((2 * F.col("together") > F.col("placed")) & (F.col("other_rows") >= min_ratio * F.col("rows")))
              .groupBy("norm").agg(F.min_by("target", F.struct(-F.col("other_rows"), "target")).alias("target")))
    names = groups.join(merged, "norm", "left").select("norm", F.coalesce("target", "name").alias("canonical"))
    return (counts.join(names, "norm").where(F.col("value") != F.col("canonical"))
            .select("value", "canonical"))


def replace_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Whole-value replacement in ``column`` only, in one join.

    The mapping holds one row per distinct spelling variant, so its size is
    bounded by the column's distinct values, not by the table.
    """
    m = mapping.select(F.col("value").alias("_v"), F.col("canonical").alias("_c"))
    return (df.join(m, F.col(column) == F.col("_v"), "left")
            .withColumn(column, F.coalesce(F.col("_c"), F.col(column)))
            .drop("_v", "_c"))
