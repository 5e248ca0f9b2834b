"""Test that scratch space cleanup deletes only the intermediate tables written within its scope."""

from __future__ import annotations

import pytest

from stridewind.storage import LoopState, exists, materialize_step, scratch_space


def test_scratch_space_deletes_only_its_own_tables_on_failure(spark):
    existing_df = materialize_step(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        files = (
            materialize_step(existing_df).inputFiles()
            + LoopState().advance(existing_df).inputFiles()
        )
        assert files and all(exists(spark, path) for path in files)
        raise ZeroDivisionError
    assert not any(exists(spark, path) for path in files)
    assert materialize_step(existing_df).count() == 3
