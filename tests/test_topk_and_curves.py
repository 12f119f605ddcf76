"""Top-k by factor score over several blocks, and sweeps of one model setting."""

import numpy as np
import pytest

from forkcast.model.hybrid import HybridParams, fit_hybrid
from forkcast.operators import metrics as M
from forkcast.operators.predict import split_ratings
from forkcast.plans import factorize as Fz
from tests.test_factorize import planted

KINDS = "{} string, features array<double>"


@pytest.fixture()
def sides(spark):
    rng = np.random.default_rng(3)
    # Whole numbers give many equal scores.
    users, items = ([(f"{s}{i:02d}", rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(n)]
                    for s, n in (("u", 40), ("b", 25)))
    return users, items


def _best(left, right, k):
    out = set()
    for key, p in left:
        scored = sorted((-float(np.dot(p, q)), other) for other, q in right)
        out |= {(key, rank, other, -score) for rank, (score, other) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize(("setting", "values"), [("reg_param", (0.05, 1.0)), ("item_damping", (0.0, 5.0))])
def test_curve_equals_separate_fits(spark, setting, values):
    train, test = split_ratings(planted(spark), 0.5, 42)
    params, base = HybridParams(rank=3, max_iter=4), HybridParams(factorize=False)
    rows = Fz.validation_curve(train, test, setting, values, params, base).collect()
    for row, value in zip(rows, values, strict=True):
        alone = fit_hybrid(train, HybridParams(rank=3, max_iter=4, **{setting: value}))
        expected = M.error_summary(alone.predict(test)).first()["rmse"]
        assert row[setting] == value and row["test_rmse"] == pytest.approx(expected, rel=1e-3)
        assert row["gap_test"] == pytest.approx(row["test_rmse"] - row["base_test"])
    assert [r["is_best"] for r in rows] == [r["test_rmse"] == min(x["test_rmse"] for x in rows) for r in rows]


def test_regularization_curve_columns(spark, sf_dir):
    out = Fz.validation_curve_regularization(spark, sf_dir, values=(0.1, 1.0), rank=5)
    assert out.columns == ["reg_param", "train_rmse", "test_rmse", "base_train", "base_test", "gap_train", "gap_test",
                           "is_best"]
    assert [r["reg_param"] for r in out.collect()] == [0.1, 1.0]


def test_drawn_values_fill_their_ranges():
    draws = np.linspace(0, 0.9999, 4000)
    assert {Fz.draw_value(u, "int", 1, 5) for u in draws} == {1, 2, 3, 4, 5}
    whole = [Fz.draw_value(u, "int_log", 1, 15) for u in draws]
    assert set(whole) == set(range(1, 16)) and whole.count(1) == pytest.approx(1000, abs=2)  # log 2 of log 16
    assert Fz.draw_value(0.5, "log", 0.01, 100.0) == pytest.approx(1.0)
