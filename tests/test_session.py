"""Stored intermediate tables and their end."""

from pathlib import Path

import pytest

from pitwall.operators.series import staged
from pitwall.session import checkpoint_root, materialize, temporary_tables


def _stored(spark) -> set[str]:
    return {str(p) for p in Path(checkpoint_root(spark)).glob("streams/kept-or-not-*")}


def test_temporary_tables_go_at_the_end_of_their_block(spark):
    numbers, name = spark.range(5), "kept-or-not"
    outside = materialize(numbers, name)
    before = _stored(spark)
    with temporary_tables(spark) as made:
        first = materialize(numbers, name)
        with temporary_tables(spark):
            materialize(first, name)
            assert len(_stored(spark) - before) == 2
        assert len(_stored(spark) - before) == 1
        result = materialize(first.where("id > 2"), name)
        kept = made.pop()
    assert _stored(spark) - before == {kept}
    assert result.count() == 2 and outside.count() == 5


def test_temporary_tables_go_after_an_error(spark):
    before = _stored(spark)
    with pytest.raises(ValueError, match="made up"), temporary_tables(spark):
        materialize(spark.range(5), "kept-or-not")
        raise ValueError("made up for the test")
    assert _stored(spark) == before


def test_staged_samples_are_deleted_with_their_block(spark):
    with temporary_tables(spark) as made:
        assert staged(spark.range(5)).count() == 5
        assert len(made) == 1 and Path(made[0]).exists()
    assert not Path(made[0]).exists()
