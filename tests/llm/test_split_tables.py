"""Test that HashIndex lookups match dict lookups regardless of key distribution."""

from __future__ import annotations

import numpy as np
import pytest

from stridewind.llm.split_tables import HashIndex, build_hash_arrays


@pytest.mark.parametrize("size", [0, 1, 255, 256, 100_000])
@pytest.mark.parametrize("bits", [16, 63])
def test_hash_index_matches_dict_for_present_and_missing_keys(spark, size, bits):
    keys = np.random.default_rng(0).integers(-(2**bits), 2**bits - 1, 2 * size)
    lookup_keys = np.append(keys, [-(2**63), -1, 0, 2**63 - 1])
    arrays = build_hash_arrays(keys[:size], np.arange(size) + 0.5)
    reference = dict(zip(*arrays))
    actual = HashIndex(spark.sparkContext.broadcast(arrays)).look_up(lookup_keys)
    assert actual.tolist() == [reference.get(key, 0) for key in lookup_keys]
