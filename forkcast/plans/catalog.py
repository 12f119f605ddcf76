"""Catalog jobs: deduplication, search-response ingestion and postal codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import catalog as ops
from forkcast.operators.places import correct_places, known_places
from forkcast.operators.ratings import build_dictionary
from forkcast.plans.common import PAGE_RATINGS_CTE, catalog, catalog_records, page_ratings, raw_page_ratings
from forkcast.plans.ratings import restaurants
from forkcast.session import new_output_dir
from forkcast.sources.postal_html import found_codes
from forkcast.sources.tables import read_table, write_parquet

LOOKUP_NAME = "Café Olé"


def dedup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business key, the most recently fetched copy."""
    return ops.flat_catalog(catalog_records(spark, data_dir))


def catalog_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows without exact copies, and distinct business keys."""
    return ops.dedup_report(catalog(spark, data_dir), "biz_key")


def lookup_by_name(spark: SparkSession, data_dir: str, name: str = LOOKUP_NAME) -> DataFrame:
    """Catalog rows whose name equals ``name`` exactly."""
    return (ops.lookup_by_name(catalog(spark, data_dir), name)
            .select("biz_key", "name", F.col("location.city").alias("city"), "rating", "fetched_at"))


def ingest_search_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New catalog records from stored search responses, stored in nested form.

    Writes the records and a one-row count report (raw and deduplicated
    candidates) and returns the flat view read back from the stored table.
    """
    responses = read_table(spark, data_dir, "search_responses")
    known = catalog(spark, data_dir).select("biz_key")
    records = ops.new_catalog_records(responses, known)
    folder = new_output_dir(spark, "search_catalog", out_dir)
    write_parquet(records, folder + "/records")
    cand = ops.response_candidates(responses)
    report = cand.agg(F.count(F.lit(1)).alias("n_raw"), F.count_distinct("b.id").alias("n_distinct_ids"))
    write_parquet(report, folder + "/report")
    return ops.flat_new_records(spark.read.parquet(folder + "/records"))


def response_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per postal code in each successful stored response."""
    return ops.response_zip_counts(read_table(spark, data_dir, "search_responses"))


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose last stored page was full, with the next page and offset."""
    return ops.pending_searches(read_table(spark, data_dir, "search_responses"))


def plan_catalog_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business searches still to run until every known postal code is covered."""
    return ops.open_searches(read_table(spark, data_dir, "area_codes"), read_table(spark, data_dir, "search_responses"),
                             catalog(spark, data_dir))


def region_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and listed postal code."""
    return ops.region_code_rows(read_table(spark, data_dir, "area_codes"))


def refresh_region_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add postal codes found on stored pages and not known anywhere to each area's list.

    Writes the area-to-codes object as one JSON document.
    """
    known = read_table(spark, data_dir, "area_codes")
    pages = read_table(spark, data_dir, "postal_pages")
    found = found_codes(pages).where(F.col("code").rlike(r"^[0-9]{5}$")).select("area", "code").distinct()
    known_codes = known.select(F.explode("zip_codes").alias("code")).distinct()
    new = found.join(known_codes, "code", "left_anti")
    listed = known.select("area", F.explode("zip_codes").alias("code"))
    areas = known.select("area").unionByName(pages.select("area")).distinct()
    merged = (areas.join(listed.unionByName(new.select("area", "code")).groupBy("area")
                         .agg(F.sort_array(F.collect_set("code")).alias("zip_codes")), "area", "left")
              .join(new.groupBy("area").agg(F.count(F.lit(1)).alias("n_new")), "area", "left")
              .select("area", F.coalesce("zip_codes", F.array().cast("array<string>")).alias("zip_codes"),
                      F.coalesce("n_new", F.lit(0)).cast("int").alias("n_new")))
    folder = new_output_dir(spark, "region_codes", out_dir)
    write_parquet(merged, folder + "/table")
    stored = spark.read.parquet(folder + "/table")
    # One document for the whole object: its size is one entry per area.
    doc = stored.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("area", "zip_codes"))))).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(folder + "/json")
    return stored


def catalog_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated catalog records with the rating table's business id."""
    items = build_dictionary(page_ratings(spark, data_dir), "biz_key")
    cat = catalog_records(spark, data_dir)
    return (cat.join(items.select(F.col("key").alias("biz_key"), F.col("id").alias("item_id")), "biz_key")
            .select("biz_key", "item_id", "name", F.col("location.city").alias("city"), "rating"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size beside the number of rated businesses and their overlap."""
    cat = catalog(spark, data_dir).select("biz_key").distinct().withColumn("c", F.lit(True))
    rated = raw_page_ratings(spark, data_dir).select("biz_key").distinct().withColumn("r", F.lit(True))
    both = cat.join(rated, "biz_key", "full")
    c = F.coalesce(F.col("c"), F.lit(False))
    r = F.coalesce(F.col("r"), F.lit(False))
    return both.agg(F.count_if(c).alias("n_catalog"), F.count_if(r).alias("n_rated"),
                    F.count_if(c & r).alias("n_both"), F.count_if(r & ~c).alias("n_rated_only"),
                    F.count_if(c & ~r).alias("n_catalog_only"))


def correct_business_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the restaurant catalog with one spelling for each known place, and
    returns what became of each restaurant's city and state."""
    places = known_places(read_table(spark, data_dir, "area_codes", ["area"]))
    found = restaurants(spark, data_dir)
    stored = found.withColumnsRenamed({"city": "stored_city", "state": "stored_state"})
    fixed = stored.join(correct_places(found, places), ["stored_city", "stored_state"])
    folder = new_output_dir(spark, "restaurant_places", out_dir)
    write_parquet(fixed.select(*found.columns, "stored_city", "stored_state"), folder)
    changed = (F.col("city") != F.col("stored_city")) | (F.col("state") != F.col("stored_state"))
    return spark.read.parquet(folder).select("business_id", "name", "city", "state", "stored_city", "stored_state",
                                             changed.alias("is_corrected"))


# Reference SQL (DuckDB) for the catalog jobs.

DEDUP_CATALOG_SQL = """
SELECT biz_key, name, url, rating, review_count, location.city AS city, location.state AS state,
       location.zip_code AS zip_code, coalesce(len(categories), 0)::INT AS n_categories,
       count(*) OVER (PARTITION BY biz_key) AS n_copies, fetched_at
FROM biz_catalog
QUALIFY row_number() OVER (PARTITION BY biz_key ORDER BY fetched_at DESC, review_count DESC, url ASC) = 1
"""

CATALOG_DEDUP_REPORT_SQL = """
SELECT (SELECT count(*) FROM biz_catalog) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM biz_catalog)) AS n_distinct_rows,
       (SELECT count(DISTINCT biz_key) FROM biz_catalog) AS n_keys
"""

LOOKUP_BY_NAME_SQL = """
SELECT biz_key, name, location.city AS city, rating, fetched_at FROM biz_catalog WHERE name = 'Café Olé'
"""

REGION_CODE_ROWS_SQL = """
SELECT area, zip_codes[i] AS zip_code, i::INT AS position
FROM area_codes, range(1, len(zip_codes) + 1) r(i)
"""

RESPONSE_ZIP_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT location, page, status, body, fetched_at FROM search_responses),
ok AS (SELECT *, json_extract(body, '$.businesses') AS biz FROM v
       WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.businesses') = 'ARRAY'),
e AS (SELECT location, page, fetched_at, unnest(json_extract(biz, '$[*]')) AS b FROM ok)
SELECT location, page, fetched_at, coalesce(json_extract_string(b, '$.location.zip_code'), 'N/A') AS zip_code,
       count(*) AS n_businesses
FROM e GROUP BY ALL
"""

PENDING_SEARCHES_SQL = """
WITH ok AS (SELECT location, page, fetched_at, json_array_length(json_extract(body, '$.businesses')) AS size
            FROM search_responses
            WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.businesses') = 'ARRAY'),
pg AS (SELECT location, page, arg_max(size, fetched_at) AS size FROM ok GROUP BY location, page),
loc AS (SELECT location, max(page) AS last_page, arg_max(size, page) AS last_size, sum(size) AS n_fetched
        FROM pg GROUP BY location)
SELECT location, (last_page + 1)::INT AS next_page, (50 * (last_page + 1))::INT AS "offset",
       n_fetched::BIGINT AS n_fetched
FROM loc WHERE last_size = 50
"""

PLAN_CATALOG_SEARCHES_SQL = """
WITH listed AS (SELECT zip AS location, list_sort(list(DISTINCT area)) AS areas
                FROM (SELECT area, unnest(zip_codes) AS zip FROM area_codes) WHERE zip IS NOT NULL GROUP BY zip),
ok AS (SELECT location, page, fetched_at, json_array_length(json_extract(body, '$.businesses')) AS size
       FROM search_responses
       WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.businesses') = 'ARRAY'),
last AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY location ORDER BY page DESC, fetched_at DESC, size DESC) = 1),
gone AS (SELECT location FROM search_responses
         WHERE status = 400 AND json_valid(body) AND json_extract_string(body, '$.error.code') = 'LOCATION_NOT_FOUND'),
places AS (SELECT location FROM listed UNION SELECT location FROM search_responses)
SELECT location, coalesce(areas, []) AS areas, coalesce(page + 1, 0)::INT AS next_page,
       (50 * coalesce(page + 1, 0))::INT AS "offset"
FROM places LEFT JOIN listed USING (location) LEFT JOIN last USING (location)
WHERE location NOT IN (SELECT location FROM gone)
  AND (size >= 50 OR (page IS NULL AND location NOT IN (SELECT searched_zip FROM biz_catalog)))
"""


# Reference SQL (DuckDB) over the stored tables plus the view raw_page_ratings.

CATALOG_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT biz_key FROM biz_catalog), r AS (SELECT DISTINCT biz_key FROM raw_page_ratings)
SELECT (SELECT count(*) FROM c) AS n_catalog, (SELECT count(*) FROM r) AS n_rated,
       (SELECT count(*) FROM c JOIN r USING (biz_key)) AS n_both,
       (SELECT count(*) FROM r WHERE biz_key NOT IN (SELECT biz_key FROM c)) AS n_rated_only,
       (SELECT count(*) FROM c WHERE biz_key NOT IN (SELECT biz_key FROM r)) AS n_catalog_only
"""

CATALOG_MODEL_IDS_SQL = f"""
WITH {PAGE_RATINGS_CTE},
ids AS (SELECT biz_key, (row_number() OVER (ORDER BY count(*) DESC, biz_key) - 1)::INT AS item_id
        FROM r GROUP BY biz_key),
cat AS (SELECT * FROM biz_catalog
        QUALIFY row_number() OVER (PARTITION BY biz_key ORDER BY fetched_at DESC, review_count DESC, url) = 1)
SELECT cat.biz_key, ids.item_id, cat.name, cat.location.city AS city, cat.rating FROM cat JOIN ids USING (biz_key)
"""

INGEST_SEARCH_CATALOG_SQL = """
WITH ok AS (SELECT location, page, fetched_at, json_extract(body, '$.businesses') AS biz FROM search_responses
            WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.businesses') = 'ARRAY'),
e AS (SELECT location, page, fetched_at, pos, json_extract(biz, '$[' || pos || ']') AS b
      FROM ok, range(json_array_length(biz)::BIGINT) t(pos)),
c AS (SELECT *, json_extract_string(b, '$.id') AS id FROM e),
k AS (SELECT * FROM c WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, location, page, pos) = 1)
SELECT id AS biz_key, json_extract_string(b, '$.name') AS name, json_extract_string(b, '$.url') AS url,
       json_extract_string(b, '$.rating')::DOUBLE AS rating,
       json_extract_string(b, '$.review_count')::BIGINT AS review_count,
       json_extract_string(b, '$.location.city') AS city, json_extract_string(b, '$.location.state') AS state,
       json_extract_string(b, '$.location.zip_code') AS zip_code,
       CASE WHEN json_type(b, '$.categories') = 'ARRAY' THEN json_array_length(b, '$.categories') ELSE 0 END::INT
         AS n_categories,
       location AS source_location, fetched_at
FROM k WHERE id NOT IN (SELECT biz_key FROM biz_catalog)
"""

CORRECT_BUSINESS_PLACES_SQL = r"""
WITH k AS (SELECT DISTINCT trim(regexp_extract(area, '^(.*), (.*)$', 1)) AS city,
                  trim(regexp_extract(area, '^(.*), (.*)$', 2)) AS state FROM area_codes WHERE contains(area, ', ')),
b AS (SELECT business_id, name, city AS stored_city, state AS stored_state FROM ext_businesses
      WHERE coalesce(list_contains(categories, 'Restaurants'), false)),
near AS (SELECT b.business_id, k.city, levenshtein(lower(trim(b.stored_city)), lower(trim(k.city))) AS edits
         FROM b JOIN k ON lower(trim(b.stored_state)) = lower(trim(k.state))),
c AS (SELECT business_id, city FROM near WHERE edits <= 2
      QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY edits, city) = 1),
s AS (SELECT lower(trim(state)) AS plain, min(state) AS state FROM k GROUP BY 1),
f AS (SELECT b.business_id, b.name, coalesce(c.city, b.stored_city) AS city, coalesce(s.state, b.stored_state) AS state,
             b.stored_city, b.stored_state
      FROM b LEFT JOIN c USING (business_id) LEFT JOIN s ON s.plain = lower(trim(b.stored_state)))
SELECT *, city <> stored_city OR state <> stored_state AS is_corrected FROM f
"""
