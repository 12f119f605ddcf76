"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
# Stand-in for the deviation of a single value in the standard-error bias:
# the largest 32-bit integer, which shrinks a one-rating bias to almost zero.
SINGLE_VALUE_SD = 2147483647.0


def split_hash(seed, *cols: str | Column) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('seed:col1:col2...').

    Depends only on the row's keys, so splits and folds are reproducible and
    independent of partitioning.
    """
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays (NULL when either is NULL)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def contains_literal(field: Column, term: Column) -> Column:
    """Case-insensitive literal substring test; NULL fields never match.

    ``%`` and ``_`` are ordinary characters and an empty term matches any
    non-NULL field.
    """
    return F.coalesce(F.lower(field).contains(term), F.lit(False))


def one_based_page(page: str | Column) -> Column:
    """Stored page number as int, with the legacy first page 0 read as 1."""
    p = (F.col(page) if isinstance(page, str) else page).cast("int")
    return F.when(p == 0, F.lit(1)).otherwise(p)


def stderr_shrunk(mean_d: Column, sd_d: Column, n: Column, damping: float | Column) -> Column:
    """mean(d) / (1 + (damping + sd(d)) / sqrt(n)), sd of one value taken as 2^31 - 1."""
    sd = F.coalesce(sd_d, F.lit(SINGLE_VALUE_SD))
    lam = damping if isinstance(damping, Column) else F.lit(float(damping))
    return mean_d / (F.lit(1.0) + (lam + sd) / F.sqrt(n.cast("double")))


def is_star_rating(stars: Column) -> Column:
    """True for a rating of 1 to 5, False otherwise (NULL included)."""
    return F.coalesce(stars.between(1, 5), F.lit(False))


def pick_first(df, keys: list[str], order: list[tuple[str, str]]):
    """One row per key: the first by ``order`` [(column, 'asc' | 'desc'), ...].

    Built from grouped aggregations (max or min of a struct) that combine
    map-side, and a join back that adaptive execution can split, instead of
    a window: a key holding a large share of the rows never sits in one
    task. Rows that tie on every ordering column are resolved by comparing
    the whole rows, so the choice is deterministic. NULLs order as in SQL
    (first when ascending, last when descending).
    """
    runs: list[tuple[str, list[str]]] = []
    for col, direction in order:
        if runs and runs[-1][0] == direction:
            runs[-1][1].append(col)
        else:
            runs.append((direction, [col]))
    cur = df
    cols = df.columns
    for i, (direction, run) in enumerate(runs):
        agg = F.max if direction == "desc" else F.min
        if i == len(runs) - 1:
            rank_key = F.struct(*[F.col(c) for c in run]).alias("k")
            payload = F.struct(*[F.col(c) for c in cols]).alias("p")
            picked = cur.groupBy(*keys).agg(agg(F.struct(rank_key, payload)).alias("_x"))
            return picked.select("_x.p.*")
        best = cur.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in run])).alias("_best"))
        cur = cur.join(best, keys)
        for c in run:
            cur = cur.where(F.col(c).eqNullSafe(F.col("_best")[c]))
        cur = cur.drop("_best")
    return cur
