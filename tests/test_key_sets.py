"""Test that key set membership is exact for both bitmap and join lookups."""

import pyarrow as pa
import pytest

from tallyhouse.operators import key_sets
from tallyhouse.operators.key_sets import KeySet, BloomFilter
from tests.comparing import rows

MEMBERS = [None, -(2**63), -1025, -1, 1, 1, 63, 1024, 2**63 - 1]
NON_MEMBERS = [-1024, -2, 0, 2, 64, 65, 127, 1023, 1025, 2**40]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("max_blocks", [2, 100])
def test_membership_is_exact(spark, monkeypatch, max_blocks, null_safe):
    monkeypatch.setattr(key_sets, "MAX_BLOCKS", max_blocks)
    members_df, probe_df = (
        spark.createDataFrame(pa.table({"id": ids}))
        for ids in (MEMBERS, MEMBERS + NON_MEMBERS)
    )
    key_set = KeySet(members_df, ["id"], null_safe=null_safe)
    expected = [
        (key, key in MEMBERS and (null_safe or key is not None))
        for key in MEMBERS + NON_MEMBERS
    ]
    assert key_set.in_place == (max_blocks == 100)
    assert rows(key_set.flagged(probe_df, "found")) == rows(expected)
    assert rows(key_set.among(probe_df)) == rows(
        [(key,) for key, is_member in expected if is_member]
    )
    assert rows(key_set.outside(probe_df)) == rows(
        [(key,) for key, is_member in expected if not is_member]
    )


def test_bloom_filter_has_no_false_negatives_and_loses_no_rows(spark):
    names_df = spark.createDataFrame(pa.table({"name": [None, "", "a", "a", "b"]}))
    bloom_filter = BloomFilter(names_df.filter("NOT name <=> 'b'"))
    assert rows(bloom_filter.passing(names_df, "name")) == rows(
        [(None,), ("",), ("a",), ("a",)]
    )
    assert rows(bloom_filter.ruled_out(names_df, "name")) == [("b",)]
