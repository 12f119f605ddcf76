"""Ratings, audits and crawl bookkeeping over the stored review-page archive.

Pages are parsed once (``forkcast.sources.review_html.parse_pages``); the
operators here are plain DataFrame work over the parsed records and over the
archive's page numbers. Per-business results are built from aggregations
that combine map-side, and page-level set operations are keyed on
(business, page) pairs, so one business that holds a large share of the
pages never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.columns import one_based_page
from forkcast.sources.review_html import DEFAULT_SELECTORS, PageSelectors, parse_pages


ROWS_TO_SHIP = 2_000_000  # rows of a few numbers each, some 100 MB in every executor


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a Python stage at least one task per core.

    A scan of a large archive has far more splits than cores and is left
    alone (no shuffle of the html); a small table stored in a few row
    groups is spread round-robin so the parse uses every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def parsed_pages(pages: DataFrame, sel: PageSelectors = DEFAULT_SELECTORS, max_blocks: int = 20,
                 on_anonymous: str = "stop") -> DataFrame:
    """Parsed record of every page row; the html column is not carried on."""
    cols = [c for c in ("biz_key", "page", "num_pages", "fetched_at", "html") if c in pages.columns]
    return parse_pages(spread_small_input(pages.select(*cols)), sel=sel, max_blocks=max_blocks,
                       on_anonymous=on_anonymous)


def extract_ratings(parsed: DataFrame) -> DataFrame:
    """One raw rating per paired author and review block.

    Pages with too many blocks, unequal counts or unknown author markup
    yield nothing (their rating list is empty); an anonymous author ends
    its page unless the pages were parsed with on_anonymous='skip'.
    """
    return (parsed
            .select("biz_key", "page", "fetched_at", F.inline_outer("ratings"))
            .where(F.col("position").isNotNull())
            .select("biz_key", "page", "fetched_at", "position", "user_key", "stars"))


def audit_pages(parsed: DataFrame) -> DataFrame:
    """Per page row: block counts and every rule the page breaks."""
    return parsed.select(
        "biz_key", "page", "fetched_at", "n_authors", "n_reviews", "too_many", "unequal",
        "unknown_author", "anonymous",
        (~F.col("has_pager")).alias("no_pager"),
        F.size("ratings").cast("int").alias("n_ratings"),
        (~(F.col("too_many") | F.col("unequal") | F.col("unknown_author"))).alias("usable"),
    )


def flagged_pages(parsed: DataFrame) -> DataFrame:
    """Page rows the audit flags for any reason (to be quarantined)."""
    a = audit_pages(parsed)
    return a.where(F.col("too_many") | F.col("unequal") | F.col("unknown_author")
                   | F.col("anonymous") | F.col("no_pager"))


def reduce_ratings(raw: DataFrame, user_col: str = "user_key", item_col: str = "biz_key",
                   rating_col: str = "stars") -> DataFrame:
    """One row per (user, item), keeping the highest rating.

    Keyed on the pair, so the shuffle spreads evenly even when one item or
    one user is very active.
    """
    return (raw.where(F.col(user_col).isNotNull() & F.col(item_col).isNotNull())
            .groupBy(user_col, item_col)
            .agg(F.max(rating_col).alias(rating_col)))


def located(pages: DataFrame) -> DataFrame:
    """Stored pages with their place in storage: a hash of the file's path, and
    the row's position in it. Needs a table as read from files."""
    return pages.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def shipped(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its rows have been counted to
    fit; a larger one is joined by shuffle."""
    return F.broadcast(table) if table.count() <= ROWS_TO_SHIP else table


def _without(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` at other places than these. An outer join, as the optimizer can't
    push an anti join below the columns that name a row's place."""
    return rows.join(places.withColumn("_found", F.lit(True)), ["_file", "_row"], "left").where("_found is null").drop("_found")


def latest_copies(pages: DataFrame) -> DataFrame:
    """The rows to keep, one per (business, page): the latest fetched, of equal
    ones that with the smaller html. Gives their places, page_no and num_pages.

    Places are compared instead of pages, so html is read only where copies
    were fetched at the same time.
    """
    rows = located(pages).select("biz_key", one_based_page("page").alias("page_no"), "num_pages", "fetched_at", "_file", "_row")
    newest = rows.groupBy("biz_key", "page_no").agg(F.max("fetched_at").alias("_newest"))
    latest = rows.join(newest, ["biz_key", "page_no"]).where(F.col("fetched_at").eqNullSafe(F.col("_newest"))).checkpoint()
    copies = latest.groupBy("biz_key", "page_no").agg(
        F.count("*").alias("n"), F.min(F.struct("_file", "_row", "num_pages")).alias("kept"))
    tied = (latest.join(copies.where("n > 1"), ["biz_key", "page_no"], "left_semi")
            .select("page_no", "_file", "_row").checkpoint())
    by_html = (located(pages).join(shipped(tied), ["_file", "_row"]).groupBy("biz_key", "page_no")
               .agg(F.min(F.struct("html", "_file", "_row", "num_pages")).alias("kept")))
    columns = ["biz_key", "page_no", "kept.num_pages", "kept._file", "kept._row"]
    return copies.where("n = 1").select(*columns).unionByName(by_html.select(*columns))


def pager_counts(pages: DataFrame, copies: DataFrame, wanted: DataFrame, sel: PageSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """The pager count on the first page of each business in ``wanted`` (biz_key).

    ``copies`` are the rows to go by. Only the wanted first pages are read and parsed.
    """
    firsts = copies.where("page_no = 1").join(wanted.distinct(), "biz_key", "left_semi").select("_file", "_row").checkpoint()
    html = located(pages.select("biz_key", "html")).join(shipped(firsts), ["_file", "_row"])
    return parse_pages(html.select("biz_key", "html"), sel=sel).select("biz_key", "pager_count")


def repair_archive(pages: DataFrame, sel: PageSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One-based int pages, backfilled page counts, one row per stored page.

    Keeps the latest copy of each (business, page), ties by smaller html, and
    fills a missing page count from the pager of the business's first page.
    Running it on its own stored output changes nothing. The few places to
    leave out are sent to the pages, so the pages themselves stay where they are.
    """
    copies = latest_copies(pages).checkpoint()
    places = ["_file", "_row"]
    dropped = _without(located(pages).select(*places), copies.select(*places)).checkpoint()
    counts = pager_counts(pages, copies, copies.where("num_pages is null").select("biz_key"), sel).checkpoint()
    return (_without(located(pages), shipped(dropped)).join(shipped(counts), "biz_key", "left")
            .select("biz_key", one_based_page("page").alias("page_no"),
                    F.coalesce("num_pages", "pager_count").alias("num_pages"), "fetched_at", "html"))


def archive_progress(pages: DataFrame) -> DataFrame:
    """Per (business, declared page count): highest and distinct pages, and status."""
    return (pages.withColumn("page_no", one_based_page("page"))
            .groupBy("biz_key", "num_pages")
            .agg(F.max("page_no").alias("max_page"), F.count_distinct("page_no").alias("n_pages"))
            .withColumn("status", F.when(F.col("num_pages").isNull(), F.lit(None).cast("string"))
                        .when(F.col("max_page") < F.col("num_pages"), F.lit("partial"))
                        .otherwise(F.lit("complete")))
            .select("biz_key", "num_pages", "max_page", "n_pages", "status"))


def items_missing_pages(pages: DataFrame) -> DataFrame:
    """Businesses holding fewer distinct pages than declared, with the first gap.

    The first missing page is the smallest of 1 and every stored page + 1
    that is not itself stored; the test is an anti join on (business, page),
    so it never gathers one business's pages in one task.
    """
    p = pages.select("biz_key", one_based_page("page").alias("page_no"), "num_pages")
    declared = (p.groupBy("biz_key").agg(F.max("num_pages").alias("declared"))
                .where(F.col("declared").isNotNull()))
    stored = p.select("biz_key", "page_no").distinct()
    per_biz = (stored.join(declared, "biz_key")
               .groupBy("biz_key", "declared")
               .agg(F.count("*").alias("n_stored"),
                    F.count_if(F.col("page_no").between(1, F.col("declared"))).alias("n_in_range")))
    short = per_biz.where(F.col("n_stored") < F.col("declared"))
    candidates = (stored.select("biz_key", (F.col("page_no") + 1).alias("cand"))
                  .unionByName(short.select("biz_key", F.lit(1).alias("cand"))))
    gaps = (candidates.join(short.select("biz_key", "declared"), "biz_key")
            .where(F.col("cand").between(1, F.col("declared")))
            .join(stored.withColumnRenamed("page_no", "cand"), ["biz_key", "cand"], "left_anti")
            .groupBy("biz_key").agg(F.min("cand").alias("first_missing")))
    return (short.join(gaps, "biz_key", "left")
            .select("biz_key", F.col("declared").cast("int").alias("declared"), "n_stored",
                    (F.col("declared") - F.col("n_in_range")).cast("bigint").alias("n_missing"),
                    F.col("first_missing").cast("int").alias("first_missing")))


def crawl_state(pages: DataFrame, sel: PageSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Per archived business: last stored page and declared page count.

    The declared count is the highest stored count. Only where no row stores
    one, the latest first page is parsed for it.
    """
    state = (pages.groupBy("biz_key")
             .agg(F.max(one_based_page("page")).alias("last"), F.max("num_pages").alias("stored_count")))
    uncounted = state.where("stored_count is null").select("biz_key").checkpoint()
    counts = pager_counts(pages, latest_copies(pages.where(one_based_page("page") == 1)), uncounted, sel)
    return (state.join(counts, "biz_key", "left")
            .select("biz_key", "last", "stored_count",
                    F.coalesce("stored_count", "pager_count").alias("declared")))


def pending_pages(catalog_keys: DataFrame, pages: DataFrame, per_page: int = 20,
                  sel: PageSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Pages still to fetch for every catalog business, with request offsets."""
    keys = catalog_keys.select("biz_key").distinct()
    state = crawl_state(pages, sel)
    joined = keys.join(state, "biz_key", "left")
    todo = (joined
            .withColumn("first_fetch", F.col("last").isNull())
            .withColumn("pages", F.when(F.col("first_fetch"), F.array(F.lit(1)))
                        .when(F.col("declared") > F.col("last"),
                              F.sequence(F.col("last") + 1, F.col("declared")))
                        .otherwise(F.array().cast("array<int>"))))
    return (todo.select("biz_key", F.explode("pages").alias("page"), "first_fetch")
            .select("biz_key", F.col("page").cast("int").alias("page"),
                    (F.lit(per_page) * (F.col("page") - 1)).cast("int").alias("offset"),
                    "first_fetch"))


def archive_summary(catalog_keys: DataFrame, pages: DataFrame) -> DataFrame:
    """One-row crawl status of the catalog against the archive."""
    keys = catalog_keys.select("biz_key").distinct().withColumn("in_catalog", F.lit(True))
    state = (pages.groupBy("biz_key")
             .agg(F.max(one_based_page("page")).alias("last"), F.max("num_pages").alias("declared"))
             .withColumn("complete", F.coalesce(F.col("last") >= F.col("declared"), F.lit(False)))
             .withColumn("archived", F.lit(True)))
    both = keys.join(state, "biz_key", "full")
    in_cat = F.coalesce(F.col("in_catalog"), F.lit(False))
    archived = F.coalesce(F.col("archived"), F.lit(False))
    complete = F.coalesce(F.col("complete"), F.lit(False))
    return both.agg(
        F.count_if(in_cat).alias("n_total"),
        F.count_if(in_cat & archived & ~complete).alias("n_in_progress"),
        F.count_if(in_cat & complete).alias("n_complete"),
        (F.count_if(in_cat) - F.count_if(in_cat & complete)).alias("n_remaining"),
        F.count_if(~in_cat & archived).alias("n_archive_only"),
    )
