"""Tests for table diffs and for the impact of multiline, header-based CSV parsing on the marts."""

import math

import pytest

from cartloom.customers.churn import ChurnRule
from cartloom.plans.marts import MARTS
from cartloom.plans.queries import extract_reading_impact
from cartloom.quality.differences import diff_tables
from cartloom.sources.extracts import CsvFormat, open_extracts
from tests.comparing import assert_same_rows, same_value

# Maps each key to (old rows, new rows, expected outcome).
CASES = {
    None: ([(None, None)], [(None, None)], "same"),
    "summed otherwise": ([(0.1 + 0.2 + 0.3, "a")], [(0.3 + 0.2 + 0.1, "a")], "same"),
    "not a number": ([(math.nan, "a")], [(math.nan, "a")], "same"),
    "infinite": ([(math.inf, "a")], [(math.inf, "a")], "same"),
    "no longer infinite": ([(math.inf, "a")], [(1.0, "a")], "changed"),
    "a number again": ([(math.nan, "a")], [(1.0, "a")], "changed"),
    "one cent": ([(1000.0, "a")], [(1000.01, "a")], "changed"),
    "blanked": ([(0.0, "a")], [(None, "a")], "changed"),
    "respelled": ([(1.0, "a")], [(1.0, "A")], "changed"),
    "loaded twice": ([(1.0, "a")] * 2, [(1.0, "a")], "changed"),
    "new": ([], [(None, None)], "added"),
    "gone": ([(1.0, "a")], [], "removed"),
}


def test_diff_tables_classifies_each_key(spark):
    schema = "key string, amount double, label string"
    old_df, new_df = (
        spark.createDataFrame(
            [(key, *row) for key, case in CASES.items() for row in case[side]], schema
        )
        for side in (0, 1)
    )
    diff_df = diff_tables(old_df.select("label", "amount", "key"), new_df, ["key"])
    assert_same_rows(
        diff_df.select("key", "outcome"),
        [(key, case[2]) for key, case in CASES.items()],
    )
    assert_same_rows(
        diff_df.filter("key = 'one cent'"),
        [("one cent", "changed", 1000.0, 1000.01, "a", "a")],
    )


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_reading_impact_counts_rows_by_diff_outcome(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    sources = [
        open_extracts(spark, data_dir, CsvFormat(enabled, by_name=enabled))
        for enabled in (False, True)
    ]
    expected = []
    for mart in MARTS.values():
        old, new = (
            {
                tuple(row[name] for name in mart.key): row
                for row in mart.build(source, ChurnRule()).collect()
            }
            for source in sources
        )
        common_keys = old.keys() & new.keys()
        num_same = sum(all(map(same_value, old[key], new[key])) for key in common_keys)
        expected.append(
            (
                mart.name,
                num_same,
                len(common_keys) - num_same,
                len(new.keys() - common_keys),
                len(old.keys() - common_keys),
            )
        )
    assert_same_rows(extract_reading_impact(spark, data_dir), expected)
