"""The reporting mart: multiples, break-even and fund-size ratios for every fund valuation."""

from __future__ import annotations

from fundkeel.functions import aliased, breaks_even, comma_list, multiples, ratio
from fundkeel.models.intermediate import SNAPSHOT_COLUMNS, with_flows_to_date
from fundkeel.models.valuations import DATE_ID_JOIN_KEYS
from fundkeel.operators.relations import Relation, relational

# Mart columns. Reports depend on this order.
MART_COLUMNS = """
    nav_id fund_id valuation_date_key valuation_date quarter_end quarter_sequence
    calendar_year quarter_label quarter_number year_quarter year_month month_number month_name
    fund_code fund_name vintage_year strategy sub_strategy geography sector_focus manager domicile fund_status
    base_currency reporting_currency fund_size fund_size_chf_final_close
    first_close_date final_close_date investment_period_years fund_life_years
    currency nav_amount unfunded_commitment
    cumulative_paid_in cumulative_distributions cumulative_net_cashflow total_value value_creation
    fx_rate_to_chf nav_amount_chf unfunded_commitment_chf
    cumulative_paid_in_chf cumulative_distributions_chf cumulative_net_cashflow_chf total_value_chf value_creation_chf
    paid_in_pct_of_fund_size paid_in_pct_of_fund_size_chf nav_pct_of_fund_size nav_pct_of_fund_size_chf
    unfunded_pct_of_fund_size unfunded_pct_of_fund_size_chf
    total_value_pct_of_fund_size total_value_pct_of_fund_size_chf
    dpi rvpi tvpi break_even_flag valuation_status
""".split()

# Measures that are also reported as a fraction of fund size, and the fund size column for each currency suffix.
_SIZE_RATIO_NUMERATORS = {
    "paid_in": "cumulative_paid_in",
    "nav": "nav_amount",
    "unfunded": "unfunded_commitment",
    "total_value": "total_value",
}
_FUND_SIZE_COLUMNS = {"": "fund_size", "_chf": "fund_size_chf_final_close"}
_SIZE_RATIOS = {
    f"{name}_pct_of_fund_size{suffix}": ratio(numerator + suffix, size_column)
    for name, numerator in _SIZE_RATIO_NUMERATORS.items()
    for suffix, size_column in _FUND_SIZE_COLUMNS.items()
}

# Multiples are computed in the reporting currency, so that funds can be compared and pooled.
_CHF_POSITION_COLUMNS = (
    "nav_amount_chf",
    "cumulative_paid_in_chf",
    "cumulative_distributions_chf",
)


@relational
def valuation_performance(fact_nav: Relation, fact_cashflows: Relation) -> str:
    """Add the mart's measures to every valuation, for jobs that do not need fund or date attributes."""
    value_exprs = {}
    for suffix in ("", "_chf"):
        total_value = f"nav_amount{suffix} + cumulative_distributions{suffix}"
        value_exprs[f"total_value{suffix}"] = total_value
        value_exprs[f"value_creation{suffix}"] = (
            f"{total_value} - cumulative_paid_in{suffix}"
        )
    measures = aliased(
        **value_exprs,
        **multiples(*_CHF_POSITION_COLUMNS),
        break_even_flag=f"int({breaks_even(*_CHF_POSITION_COLUMNS)})",
    )
    return f"SELECT *, {measures} FROM {with_flows_to_date(fact_nav, fact_cashflows, DATE_ID_JOIN_KEYS)}"


@relational
def mart_fund_quarterly_performance(
    fact_nav: Relation, fact_cashflows: Relation, dim_fund: Relation, dim_date: Relation
) -> str:
    """One row per valuation. Rows with an unmatched fund or date are kept, with null attributes for that dimension."""
    return f"""
        SELECT {comma_list(MART_COLUMNS)}
        FROM (SELECT *, {aliased(valuation_date_key="date_id", **_SIZE_RATIOS)}
              FROM {valuation_performance(fact_nav, fact_cashflows)}
              LEFT JOIN {dim_fund} USING (fund_id)
              LEFT JOIN {dim_date} USING (date_id))"""


@relational
def mart_fund_performance_legacy(int_fund_performance_snapshots: Relation) -> str:
    """Build the narrower legacy mart. It excludes undated flows; value creation is null until capital is paid in."""
    total_value = "nav_amount_chf + cumulative_distributions_chf"
    measures = aliased(
        total_value_chf=total_value,
        **multiples(*_CHF_POSITION_COLUMNS),
        value_creation_chf=f"{total_value} - nullif(cumulative_paid_in_chf, 0)",
        break_even_flag=breaks_even(*_CHF_POSITION_COLUMNS),
        **{
            name: _SIZE_RATIOS[name]
            for name in ("paid_in_pct_of_fund_size_chf", "nav_pct_of_fund_size_chf")
        },
    )
    base_columns = comma_list(
        column for column in SNAPSHOT_COLUMNS if column != "valuation_status"
    )
    return f"SELECT {base_columns}, {measures}, valuation_status FROM {int_fund_performance_snapshots}"
