"""Deduplicate, validate and upsert versioned releases of the yearly accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal, window_spec
from fitloom.functions.text import is_invalid_number, parse_number
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    transform_columns,
    project,
    stack,
)
from fitloom.operators.ranking import get_latest_records
from fitloom.operators.series import SeriesSpec, add_features, diff
from fitloom.runtime import run_concurrently
from fitloom.sources.output import Output
from fitloom.sources.schemas import MEASURES, YEARLY_ACCOUNTS
from fitloom.sources.stored_table import Batch, StoredTable
from fitloom.sources.tables import read_table

ECONOMY_YEAR = ("economy_id", "acct_year")
# Each series is short: after deduplication, an economy has one row per year regardless of its release count.
ECONOMY_SERIES = SeriesSpec(keys=("economy_id",), order=("acct_year",), short=True)

_VERSION_COLUMNS = ("record_id",)


def _select_releases_with_year(
    releases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return project(
        releases.filter("acct_year IS NOT NULL"),
        *ECONOMY_YEAR,
        *_VERSION_COLUMNS,
        *columns,
    )


def current_accounts(
    releases: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest record for each economy and year, with its measures parsed as numbers."""
    latest = get_latest_records(
        _select_releases_with_year(releases, measures), ECONOMY_YEAR, _VERSION_COLUMNS
    )
    return transform_columns(latest, measures, parse_number)


def accounts_by_vintage(
    releases: DataFrame, vintages: Sequence[int], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return a point-in-time snapshot of ``current_accounts`` as of the end of each ``vintage`` year.

    A version is valid from its release until a newer one supersedes it, so it is ranked and parsed once
    before being exploded across the vintages in that interval.
    """
    vintages_expr = f"cast({literal(vintages)} AS array<int>)"
    with_first_vintage = with_columns(
        releases,
        _since=f"array_min(filter({vintages_expr}, vintage -> vintage >= year(released_at)))",
    )
    eligible_releases = _select_releases_with_year(
        with_first_vintage.filter("_since IS NOT NULL"), [*measures, "_since"]
    )
    versions = transform_columns(
        get_latest_records(
            eligible_releases, [*ECONOMY_YEAR, "_since"], _VERSION_COLUMNS
        ),
        measures,
        parse_number,
    )
    newer_versions_window = f"{window_spec(ECONOMY_YEAR, [*_VERSION_COLUMNS, '_since'])} DESC ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    valid_vintages_expr = f"filter({vintages_expr}, vintage -> vintage >= _since AND coalesce(vintage < _until, true))"
    snapshots = with_columns(
        with_columns(versions, _until=f"min(_since) OVER ({newer_versions_window})"),
        vintage=f"explode({valid_vintages_expr})",
    )
    return snapshots.drop("_since", "_until")


def read_current_accounts(
    spark: SparkSession, folder: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Read the releases from an input folder and return their ``current_accounts``."""
    return current_accounts(read_table(spark, folder, YEARLY_ACCOUNTS), measures)


def find_bad_cells(releases: DataFrame) -> DataFrame:
    """Return one row per cell that is neither numeric nor a missing-value marker, with its ``raw_text``."""
    cells = stack(
        releases, [*_VERSION_COLUMNS, *ECONOMY_YEAR], MEASURES, "measure", "raw_text"
    )
    return cells.filter(is_invalid_number("raw_text"))


def accounts_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report cells in any release that would fail strict parsing: neither numeric nor a missing-value marker."""
    return find_bad_cells(read_table(spark, folder, YEARLY_ACCOUNTS))


def accounts_year_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate and missing years per economy, as both would distort row-based lags."""
    releases = with_columns(
        read_table(spark, folder, YEARLY_ACCOUNTS), acct_year="bigint(acct_year)"
    )
    version_counts = aggregate(releases, ECONOMY_YEAR, versions="count(*)")
    return aggregate(
        add_features(version_counts, ECONOMY_SERIES, {"step": diff("acct_year")}),
        ECONOMY_SERIES.keys,
        n_rows="sum(versions)",
        null_year_rows="sum(if(acct_year IS NULL, versions, 0))",
        n_years="count(acct_year)",
        first_year="int(min(acct_year))",
        last_year="int(max(acct_year))",
        repeated_years="count_if(acct_year IS NOT NULL AND versions > 1)",
        missing_years="coalesce(sum(step - 1), 0)",
        longest_gap="coalesce(max(step - 1), 0)",
    )


class CurrentAccounts:
    """A persisted ``table`` of current accounts. Merges are idempotent and order-independent."""

    def __init__(self, out: Output, measures: Sequence[str] = MEASURES) -> None:
        schema = "economy_id long, acct_year int, record_id long, " + ", ".join(
            f"{m} double" for m in measures
        )
        self.table = StoredTable(out.spark, out.path("accounts"), schema, "economy_id")
        self._measures = measures

    def merge(self, batch: Batch, releases: DataFrame) -> None:
        """Upsert a batch of releases, inserting new years and replacing the entire row for revised ones."""
        updates = transform_columns(
            _select_releases_with_year(releases, self._measures),
            self._measures,
            parse_number,
        )
        self.table.upsert(batch, updates, ECONOMY_YEAR, _VERSION_COLUMNS)


def accounts_revision_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    years_per_batch: int = 30,
) -> DataFrame:
    """Upsert all releases into ``accounts`` in batches by release date, resuming on a rerun.

    Batch IDs are derived from record IDs, so a committed batch is skipped unless it has new records.
    Releases without a year go to ``quarantine``.
    """
    writer = Output(spark, output)
    releases = read_table(spark, folder, YEARLY_ACCOUNTS)
    accounts = CurrentAccounts(writer)

    def build_period_filter(period: int | None) -> str:
        """Build a timestamp range predicate that can be pushed down to Parquet statistics."""
        if period is None:
            return "released_at IS NULL"
        start, stop = (
            f"make_timestamp_ntz({years_per_batch * index}, 1, 1, 0, 0, 0)"
            for index in (period, period + 1)
        )
        return f"released_at >= {start} AND released_at < {stop}"

    def merge_batches() -> None:
        batched = with_columns(
            releases, era=f"floor(year(released_at) / {years_per_batch})"
        )
        batches = aggregate(
            batched,
            ["era"],
            records="count(*)",
            digest="hex(bit_xor(xxhash64(record_id)))",
        )
        for period, record_count, digest in sorted(
            batches.collect(), key=lambda batch: batch.era or 0
        ):
            accounts.merge(
                Batch(f"{period}-{record_count}-{digest}"),
                releases.filter(build_period_filter(period)),
            )

    missing_year_df = with_columns(
        releases.filter("acct_year IS NULL"), reason="'no_year'"
    )
    run_concurrently(
        spark, merge_batches, lambda: writer.table("quarantine", missing_year_df)
    )
    return accounts.table.read()
