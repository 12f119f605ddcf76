"""A DuckDB connection with the stored tables plus ``raw_page_ratings``.

The raw ratings are read page by page with the same page reader, but
outside Spark, so the tests check the distributed plumbing (Arrow batches,
explode, grouping) against a plain loop.
"""

import functools

import pandas as pd

from forkcast.sources.review_html import read_page
from tests.conftest import duck


@functools.lru_cache(maxsize=None)
def raw_ratings_frame(data_dir: str) -> pd.DataFrame:
    con = duck(data_dir)
    rows = con.execute("SELECT biz_key, page, fetched_at, html FROM review_pages").fetchall()
    out = []
    for biz, page, fetched, html in rows:
        for r in read_page(html, reader="parser")["ratings"]:
            out.append((biz, page, fetched, r["position"], r["user_key"], r["stars"]))
    return pd.DataFrame(out, columns=["biz_key", "page", "fetched_at", "position", "user_key", "stars"])


def pages_con(data_dir: str):
    con = duck(data_dir)
    frame = raw_ratings_frame(data_dir)
    con.register("raw_frame", frame)
    con.execute("CREATE TABLE raw_page_ratings AS SELECT biz_key, page, fetched_at, position::INT AS position, "
                "user_key, stars::INT AS stars FROM raw_frame")
    return con


@functools.lru_cache(maxsize=None)
def page_facts_frame(data_dir: str) -> pd.DataFrame:
    con = duck(data_dir)
    rows = con.execute("SELECT biz_key, page, num_pages, fetched_at, html FROM review_pages").fetchall()
    out = []
    for biz, page, num_pages, fetched, html in rows:
        p = read_page(html, reader="parser")
        out.append((biz, page, num_pages, fetched, html, p["pager_count"], p["n_authors"], p["n_reviews"],
                    p["too_many"], p["unequal"], p["unknown_author"], p["anonymous"], not p["has_pager"],
                    len(p["ratings"])))
    cols = ["biz_key", "page", "num_pages", "fetched_at", "html", "pager_count", "n_authors", "n_reviews",
            "too_many", "unequal", "unknown_author", "anonymous", "no_pager", "n_ratings"]
    return pd.DataFrame(out, columns=cols)


def facts_con(data_dir: str):
    con = pages_con(data_dir)
    con.register("facts_frame", page_facts_frame(data_dir))
    con.execute("CREATE TABLE page_pagers AS SELECT biz_key, page, num_pages, fetched_at, html, "
                "pager_count::INT AS pager_count FROM facts_frame")
    con.execute("CREATE TABLE page_audit AS SELECT biz_key, page, fetched_at, n_authors::INT AS n_authors, "
                "n_reviews::INT AS n_reviews, too_many, unequal, unknown_author, anonymous, no_pager, "
                "n_ratings::INT AS n_ratings, NOT (too_many OR unequal OR unknown_author) AS usable FROM facts_frame")
    return con
