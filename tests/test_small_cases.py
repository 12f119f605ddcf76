"""Worked examples with expected values computed by hand from the formulas."""

import math

import pytest

from forkcast.operators import bias as B
from forkcast.operators import metrics as M
from forkcast.operators.ratings import build_dictionary, filter_support
from forkcast.operators.predict import split_ratings

SMALL = [(0, 0, 5), (0, 1, 3), (0, 2, 4), (1, 0, 4), (1, 1, 1), (2, 0, 5), (2, 1, 2), (3, 1, 4)]


@pytest.fixture()
def small(spark):
    rows = [(f"u{u}", f"i{i}", r) for u, i, r in SMALL]
    return spark.createDataFrame(rows, "user_key string, biz_key string, stars int")


def _by_key(df, key):
    return {r[key]: r["bias"] for r in df.collect()}


def test_stderr_biases(small):
    stats = B.rating_stats(small)
    st = stats.first()
    assert st["mu"] == pytest.approx(3.5) and st["sd"] == pytest.approx(1.414214, abs=1e-6)
    ib = B.item_bias_stderr(small, stats, 0.5)
    ub = B.user_bias_stderr(small, stats, ib, 0.5)
    got_i, got_u = _by_key(ib, "biz_key"), _by_key(ub, "user_key")
    assert got_i["i0"] == pytest.approx(0.719273, abs=1e-6)
    assert got_i["i1"] == pytest.approx(-0.527566, abs=1e-6)
    assert abs(got_i["i2"]) < 1e-9
    assert got_u["u0"] == pytest.approx(0.289107, abs=1e-6)
    assert got_u["u1"] == pytest.approx(-0.491385, abs=1e-6)
    assert got_u["u2"] == pytest.approx(-0.042981, abs=1e-6)
    assert abs(got_u["u3"]) < 1e-8


def test_count_biases(small):
    stats = B.rating_stats(small)
    ib = B.item_bias_count(small, stats, 25)
    ub = B.user_bias_count(small, stats, ib, 10)
    got_i, got_u = _by_key(ib, "biz_key"), _by_key(ub, "user_key")
    assert [round(got_i[k], 6) for k in ("i0", "i1", "i2")] == [0.125, -0.137931, 0.019231]
    assert [round(got_u[k], 6) for k in ("u0", "u1", "u2", "u3")] == [0.1149, -0.165589, 0.001078, 0.057994]


@pytest.fixture()
def tied(spark):
    ratings = [1, 3, 1, 1, 5, 4, 5, 5, 5, 5]
    rows = [("u", f"i{i + 1:02d}", r, 3.8) for i, r in enumerate(ratings)]
    return spark.createDataFrame(rows, "user_key string, biz_key string, stars int, prediction double")


def test_tied_predictions_ndcg(tied):
    detail = M.rank_detail(tied)
    whole = M.ndcg_by_user(detail).first()
    assert whole["dcg"] == pytest.approx(13.377024, abs=1e-6)
    assert whole["idcg"] == pytest.approx(18.072684, abs=1e-6)
    assert M.ndcg_by_user(detail, k=10).first()["ndcg"] == pytest.approx(0.740179, abs=1e-6)
    assert M.ndcg_by_user(detail, k=3).first()["ndcg"] == pytest.approx(0.318433, abs=1e-6)
    assert M.top_quantile_loss(tied).first()["loss"] == pytest.approx(1.5)


def test_ndcg_laws(spark, tied):
    from pyspark.sql import functions as F
    perfect = tied.withColumn("prediction", F.col("stars") + F.lit(0.0))
    assert M.ndcg_by_user(M.rank_detail(perfect)).first()["ndcg"] == pytest.approx(1.0)
    noisy = tied.withColumn("prediction", F.col("stars") * 0.7 + F.length("biz_key") * 0.01)
    transformed = noisy.withColumn("prediction", F.exp("prediction") * 3 + 1)
    a = M.ndcg_by_user(M.rank_detail(noisy)).first()["ndcg"]
    b = M.ndcg_by_user(M.rank_detail(transformed)).first()["ndcg"]
    assert 0 < a <= 1 and a == pytest.approx(b)


def test_fcp_matches_pair_loop(spark):
    import random
    rng = random.Random(5)
    # Made-up predictions with ties, across a few users.
    rows = [(f"u{u}", f"i{i}", rng.randint(1, 5), float(rng.randint(0, 6)) / 2) for u in range(6) for i in range(15)]
    df = spark.createDataFrame(rows, "user_key string, biz_key string, stars int, prediction double")
    got = M.concordant_pairs(df).first()
    conc = disc = 0
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[2] > b[2]:
                if a[3] > b[3]:
                    conc += 1
                else:
                    disc += 1
    assert (got["n_concordant"], got["n_discordant"]) == (conc, disc)
    assert got["fcp"] == pytest.approx(conc / (conc + disc))


def test_dictionary_is_dense_and_ordered(spark):
    rows = [("a",)] * 3 + [("b",)] * 3 + [("c",)] * 5 + [("d",)] + [(f"k{i:03d}",) for i in range(40)]
    df = spark.createDataFrame(rows, "key string")
    got = {r["key"]: r["id"] for r in build_dictionary(df, "key", n_partitions=3).collect()}
    assert sorted(got.values()) == list(range(len(got)))
    assert got["c"] == 0 and got["a"] == 1 and got["b"] == 2
    singles = sorted(["d"] + [f"k{i:03d}" for i in range(40)])
    assert [got[k] for k in singles] == list(range(3, 3 + len(singles)))


def test_split_is_disjoint_complete_and_partition_free(spark, small):
    train, test = split_ratings(small, 0.5, 42)
    a = {tuple(r) for r in train.collect()}
    b = {tuple(r) for r in test.collect()}
    assert not a & b and len(a | b) == len(SMALL)
    train2, _ = split_ratings(small.repartition(5), 0.5, 42)
    assert {tuple(r) for r in train2.collect()} == a


def test_support_filter_is_one_pass(spark):
    rows = [("u1", "i1", 5), ("u1", "i2", 4), ("u2", "i1", 3), ("u3", "i3", 2), ("u3", "i1", 1)]
    df = spark.createDataFrame(rows, "user_key string, biz_key string, stars int")
    got = {(r[0], r[1]) for r in filter_support(df, 1, 1).collect()}
    # i2 and i3 have one rating each; u1 and u3 keep only their i1 rows, counted before filtering.
    assert got == {("u1", "i1"), ("u3", "i1")}


def test_canonical_values_merge_variants_and_typos(spark):
    from pyspark.sql import functions as F

    from forkcast.operators.catalog import canonical_values, replace_values
    # Made-up city and state spellings: case, spacing, punctuation and typos, the first letter's included.
    rows = [(c, "WA", "981") for c in ["Lake Town"] * 9 + ["lake town", "Lake Town ", "Lake Twon", "Laketown,", "Kake Town"]]
    rows += [("Oakvale", "WA", "982")] * 3 + [("Oakvle", "WQ", "982"), (None, None, None), ("", "", "982")]
    # A real place that is only named like another one, and a typo without a place.
    rows += [("Welton", "OR", "970"), ("Wellton", "WA", "983"), ("Oakvalle", "WA", None)] + [("Wellton", "WA", "983")] * 8
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "city string, state string, area string, id int")
    m = {r["value"]: r["canonical"] for r in canonical_values(df, "city", F.col("area")).collect()}
    assert m == {"lake town": "Lake Town", "Lake Town ": "Lake Town", "Lake Twon": "Lake Town",
                 "Laketown,": "Lake Town", "Kake Town": "Lake Town", "Oakvle": "Oakvale"}
    states = canonical_values(df, "state", F.col("area"))
    assert [tuple(r) for r in states.collect()] == [("WQ", "WA")]
    fixed = replace_values(df, "state", states)
    assert {r["state"] for r in fixed.collect()} == {"WA", "OR", "", None}
    assert fixed.count() == len(rows) and set(fixed.columns) == set(df.columns)
