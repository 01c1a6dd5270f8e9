from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from wattloom.llm.support.arrays import distinct, stable_argsort


@given(arrays(st.sampled_from([np.int32, np.int64, np.uint64]), st.integers(0, 200)))
def test_stable_argsort_matches_numpy(values):
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


def test_stable_argsort_orders_uint64_values_differing_only_in_low_bits():
    values = np.array([2**64 - 1, 3, 2**64 - 2, 2, 3, 0], np.uint64)
    assert stable_argsort(values).tolist() == [5, 3, 1, 4, 2, 0]


def test_distinct_matches_numpy_unique_on_large_array():
    rng = np.random.default_rng(0)
    values = rng.choice(rng.integers(-(2**63), 2**63, 5_000), 100_000)
    for actual, expected in zip(
        distinct(values), np.unique(values, return_inverse=True), strict=True
    ):
        assert np.array_equal(actual, expected)
