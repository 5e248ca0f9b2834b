"""Test that the sort-based array helpers exactly match the pandas and ``Counter`` reference results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stridewind.llm.arrays import count_distinct_rows, duplicated


@pytest.mark.parametrize("size", [0, 1, 3000])
@pytest.mark.parametrize("keep", ["first", False])
def test_duplicated_distinguishes_hashes_differing_only_in_low_bits(size, keep):
    rng = np.random.default_rng(0)
    hashes = rng.choice([-(2**63), -2000, 0, 2**62], size) + rng.integers(0, 2000, size)
    assert (
        duplicated(hashes, keep).tolist() == pd.Series(hashes).duplicated(keep).tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
@pytest.mark.parametrize(
    "values", [(0,), (0, 1, 2**20 - 1), (0, 2**21 - 1), (-1, 0, 2**62)]
)
def test_counts_distinct_rows_with_and_without_bit_packing(size, values):
    rng = np.random.default_rng(0)
    columns = [
        np.sort(rng.choice([-(2**63), 5, 2**63 - 1], size)),
        *rng.choice(values, (3, size)),
    ]
    expected = [(*row, count) for row, count in sorted(Counter(zip(*columns)).items())]
    assert list(zip(*count_distinct_rows(columns))) == expected
