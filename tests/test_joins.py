"""Lookup joins: the hot-key split gives exactly the plain join's rows for every join type."""

from __future__ import annotations

import pytest

from skein.operators.joins import lookup_join, split_hot_keys_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_split_equals_plain_join(spark, how):
    # Made-up rows: key 1 holds most of the large side, key None and 9 have no lookup row,
    # key 2 has two lookup rows so inner and left joins fan out.
    fact = spark.createDataFrame(
        [(1, f"a{i}") for i in range(40)] + [(2, "b"), (2, "c"), (3, "d"), (None, "e"), (9, "f")],
        "k int, v string",
    )
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (3, "three"), (None, "none")], "k int, w string")
    plain = sorted(map(tuple, fact.join(lookup, "k", how).collect()), key=str)
    split = sorted(map(tuple, split_hot_keys_join(fact, lookup, ["k"], how, hot_key_rows=5).collect()), key=str)
    assert split == plain
    forced = sorted(map(tuple, lookup_join(fact, lookup, "k", how, max_bytes=0).collect()), key=str)
    assert forced == plain
