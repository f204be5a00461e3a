"""Gross multiple on invested capital (MOIC): (proceeds + fair value) / invested capital."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import named, ratio
from fundkeel.models.valuations import filter_valid_dates, get_latest_asset_values
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.periods import levels_to_deltas, carry_forward

_AMOUNT_COLUMNS = ["cumulative_invested", "cumulative_proceeds", "fair_value"]
_CHF_AMOUNT_COLUMNS = [f"{name}_chf" for name in _AMOUNT_COLUMNS]
_NATIVE_MULTIPLE = ratio("cumulative_proceeds + fair_value", "cumulative_invested")


def compute_latest_multiples(
    fact_asset_values: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute each asset's latest MOIC in native currency and CHF, and its gap to the target set at entry."""
    latest_values = get_latest_asset_values(
        fact_asset_values,
        "fund_id",
        "asset_status",
        *_AMOUNT_COLUMNS,
        *_CHF_AMOUNT_COLUMNS,
    )
    return latest_values.join(
        assets.select("asset_id", "asset_name", "gross_moic_target"), "asset_id", "left"
    ).select(
        "asset_id",
        "fund_id",
        "asset_name",
        "valuation_date",
        "asset_status",
        *named(
            gross_moic=_NATIVE_MULTIPLE,
            gross_moic_chf=ratio(
                "cumulative_proceeds_chf + fair_value_chf", "cumulative_invested_chf"
            ),
            realized_moic=ratio("cumulative_proceeds", "cumulative_invested"),
            gap_to_target="gross_moic - gross_moic_target",
        ),
    )


def with_moic_differences(loaded_valuations: DataFrame) -> DataFrame:
    """Add the MOIC recomputed from native-currency amounts and its gap to the manager-reported ``gross_moic``."""
    return loaded_valuations.select(
        "*",
        *named(computed_moic=_NATIVE_MULTIPLE, moic_gap="gross_moic - computed_moic"),
    )


def compute_sector_returns(
    fact_asset_values: DataFrame, assets: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute each sector's pooled MOIC and loss ratio at every year end in ``dim_date``.

    Exited assets are carried forward at their last valuation to avoid survivorship bias.
    """
    valuations = filter_valid_dates(fact_asset_values).selectExpr(
        "*", "year(valuation_date) AS calendar_year"
    )
    year_end_values = get_latest_per_key(
        valuations,
        ["asset_id", "calendar_year"],
        ["date_id", "asset_snapshot_id"],
        _CHF_AMOUNT_COLUMNS,
    )
    loss_expr = "greatest(cumulative_invested_chf - cumulative_proceeds_chf - fair_value_chf, 0)"
    output_metrics = {
        "asset_count": "1",
        "losing_assets": f"int({loss_expr} > 0)",
        "invested_chf": "cumulative_invested_chf",
        "proceeds_chf": "cumulative_proceeds_chf",
        "fair_value_chf": "fair_value_chf",
    }
    level_columns = [*output_metrics, "lost_chf"]
    snapshots = year_end_values.select(
        "asset_id", "calendar_year", *named(**output_metrics, lost_chf=loss_expr)
    )
    deltas = levels_to_deltas(snapshots, ["asset_id"], "calendar_year", level_columns)
    year_ends = dim_date.filter("month(full_date) = 12 AND day(full_date) = 31").select(
        *named(calendar_year="year(full_date)")
    )
    sector_deltas = deltas.join(assets.select("asset_id", "sector"), "asset_id", "left")
    return carry_forward(
        sector_deltas, ["sector"], "calendar_year", level_columns, calendar=year_ends
    ).select(
        "sector",
        "calendar_year",
        *output_metrics,
        *named(
            pooled_moic=ratio("proceeds_chf + fair_value_chf", "invested_chf"),
            loss_ratio=ratio("lost_chf", "invested_chf"),
        ),
    )
