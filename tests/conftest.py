import math
import os
import tempfile

import duckdb
import pytest

from forkcast.session import build_session

TABLES = [
    "biz_catalog", "review_pages", "search_responses", "postal_pages", "area_codes", "ext_businesses",
    "ext_reviews", "visitor_requests", "rating_edits", "tuning_trials",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forkcast-test-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "ckpt"),
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_rows_match(actual, expected, tol=1e-6):
    """Compare two row lists as multisets, floats within ``tol``."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or x == "nan" or y == "nan":
                    assert x == y, (ra, re_)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, data_dir, sql, tol=1e-6):
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert names == df.columns, (names, df.columns)
    assert_rows_match(rows_of(df), expected, tol)


@pytest.fixture(scope="session")
def data_root_dir():
    return data_root()
