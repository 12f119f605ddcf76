import re

import pytest

from forkcast.functions.columns import dot
from forkcast.plans import evaluation as E
from forkcast.plans import models as Mo


PYTHON_ROW_UDF = re.compile(r"BatchEvalPython|ArrowEvalPython")


def window_lists(plan: str) -> list[int]:
    """For each Window node, the number of top-level bracket lists it prints:
    3 (expressions, partition keys, order) when partitioned, 2 when not."""
    counts = []
    for line in plan.split("\n"):
        at = line.find("Window [")
        if at < 0:
            continue
        depth, lists = 0, 0
        for ch in line[at + len("Window "):]:
            if ch in "[(":
                if depth == 0 and ch == "[":
                    lists += 1
                depth += 1
            elif ch in "])":
                depth -= 1
        counts.append(lists)
    return counts


def test_window_detector_sees_an_unpartitioned_window(spark, sf_dir):
    from forkcast.plans.profile import top_raters
    df = top_raters(spark, sf_dir)
    df.collect()
    assert 2 in window_lists(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [Mo.item_user_biases, Mo.predict_hybrid, E.rank_detail, E.concordant_pairs,
                                 ])
def test_plans_stay_jvm_side_and_partition_windows(spark, sf_dir, job):
    df = job(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_ROW_UDF.search(plan)
    assert all(n == 3 for n in window_lists(plan))
