"""Tests for the point-in-time correctness and shuffle cost of account vintages."""

import pytest

from fitloom.operators.columns import project
from fitloom.plans.accounts.releases import accounts_by_vintage, current_accounts
from tests.support.compare import assert_same_rows
from tests.support.spark import get_shuffle_write_bytes


@pytest.fixture(scope="module")
def releases(spark):
    # Synthetic releases: dates are not in ID order, and some rows have a null date, null year or unparseable value.
    return project(
        spark.range(2000),
        record_id="id",
        economy_id="id % 41",
        acct_year="nullif(int(2000 + id % 11), 2000)",
        released_at="make_timestamp_ntz(nullif(2011 + pmod(hash(id), 14), 2011), 6, 1, 0, 0, 0)",
        gdp="if(id % 13 = 0, 'n.a.', format_number(id * 7.5, 1))",
    )


def test_returns_latest_releases_as_of_each_vintage(releases):
    vintages = [2015, 2016, 2019, 2022]
    with_duplicates_df = releases.union(releases.filter("record_id % 3 = 0"))
    actual_df = accounts_by_vintage(with_duplicates_df, vintages, ["gdp"])
    for vintage in vintages:
        expected_df = current_accounts(
            releases.filter(f"year(released_at) <= {vintage}"), ["gdp"]
        )
        assert_same_rows(
            actual_df.filter(f"vintage = {vintage}").drop("vintage"), expected_df
        )
    assert accounts_by_vintage(with_duplicates_df, [], ["gdp"]).collect() == []


def test_additional_vintages_do_not_reshuffle_releases(spark, releases):
    def measure_shuffle_bytes(vintages):
        bytes_before = get_shuffle_write_bytes(spark)
        accounts_by_vintage(releases, vintages, ["gdp"]).collect()
        return get_shuffle_write_bytes(spark) - bytes_before

    assert (
        0
        < measure_shuffle_bytes(range(2024, 2034))
        < 1.1 * measure_shuffle_bytes([2024])
    )
