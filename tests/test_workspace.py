"""Test the lifetime and cleanup of materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import assert_rows_equal
from tickgate.workspace import materialize_with_cleanup, materialized, short_lived


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_cleanup_removes_intermediates_and_preserves_input_and_result(spark):
    input_df = materialized(spark.range(4))
    intermediate_files = []

    def build():
        doubled = materialized(input_df.selectExpr("2 * id AS id"))
        intermediate_files.append(first_file(doubled))
        return doubled.filter("id > 2")

    with short_lived(spark):
        result = materialize_with_cleanup(spark, build)
        assert_rows_equal(result, [(4,), (6,)])
        assert not intermediate_files[0].exists()
    assert first_file(input_df).exists() and not first_file(result).exists()


def test_cleanup_removes_intermediates_when_build_fails(spark):
    intermediate_files = []

    def build():
        intermediate_files.append(first_file(materialized(spark.range(4))))
        raise ValueError("made up")

    with pytest.raises(ValueError, match="made up"):
        materialize_with_cleanup(spark, build)
    assert not intermediate_files[0].exists()
