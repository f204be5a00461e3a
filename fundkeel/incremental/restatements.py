"""The current valuation per fund and date, updated incrementally as restatements arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import as_total, comma_list, named
from fundkeel.models.staging import stg_nav
from fundkeel.models.valuations import filter_valid_dates
from fundkeel.session import run_concurrently
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.stored import StoredTable

_FUND_DAY_KEYS = ["fund_id", "valuation_date"]
_BOOKING_COLUMNS = [
    "nav_id",
    "nav_amount",
    "nav_amount_chf",
    "unfunded_commitment_chf",
    "valuation_status",
]
_SCHEMA = """fund_id BIGINT, valuation_date DATE, nav_id BIGINT, nav_amount DECIMAL(19,2), nav_amount_chf DECIMAL(19,2),
             unfunded_commitment_chf DECIMAL(19,2), valuation_status STRING,
             first_nav_id BIGINT, restated_by_chf DECIMAL(38,2)"""


class CurrentValuations:
    """Stores the latest booking per fund and date, with its CHF difference from the original booking."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.table = BucketedTable(spark, f"{location}/current", ["fund_id"], _SCHEMA)
        self.quarantine = StoredTable(spark, f"{location}/quarantine", ["nav_id"])

    def apply(self, fund_navs: DataFrame) -> None:
        """Upsert raw valuations into the table and quarantine those with an invalid date key.

        The highest and lowest ``nav_id`` are kept per fund and date. The merge is idempotent and order-independent,
        so a late-arriving older booking never overwrites a newer one.
        """
        valuations = stg_nav(fund_navs)
        bookings = filter_valid_dates(valuations).selectExpr(
            *_FUND_DAY_KEYS,
            *_BOOKING_COLUMNS,
            "nav_id AS first_nav_id",
            "0 AS restated_by_chf",
        )
        invalid_date_rows = valuations.filter("valuation_date IS NULL").dropDuplicates(
            ["nav_id"]
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.table.update(
                    bookings,
                    lambda existing: _merge_bookings(existing.unionByName(bookings)),
                ),
                lambda: self.quarantine.insert_missing(invalid_date_rows),
            ],
        )

    def read(self) -> DataFrame:
        """Return the current valuations."""
        return self.table.read()


def _merge_bookings(bookings: DataFrame) -> DataFrame:
    daily_bookings = bookings.groupBy(*_FUND_DAY_KEYS).agg(
        *named(
            last=f"max(struct({comma_list(_BOOKING_COLUMNS)}))",
            first="min(struct(first_nav_id, nav_amount_chf - restated_by_chf AS nav_amount_chf))",
        )
    )
    restatement_expr = as_total("last.nav_amount_chf - first.nav_amount_chf")
    return daily_bookings.selectExpr(
        *_FUND_DAY_KEYS,
        "last.*",
        "first.first_nav_id",
        f"{restatement_expr} AS restated_by_chf",
    )
