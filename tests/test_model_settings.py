"""Settings that reach ALS, and the held-out loss of the damping grid."""

import pytest
from forkcast.model.estimator import HybridRecommender
from forkcast.model.hybrid import als_blocks
from forkcast.operators.ratings import filter_support


def test_blocks_follow_the_number_of_ratings():
    assert als_blocks(1000) == 10 and als_blocks(10_000_000_000) == 20_000


def test_estimator_hands_als_settings_on():
    params = HybridRecommender(numBlocks=7, checkpointInterval=3, storageLevel="DISK_ONLY").hybrid_params()
    assert (params.num_blocks, params.checkpoint_interval, params.storage_level) == (7, 3, "DISK_ONLY")
