"""Cost drag from fund fees and expenses, and reconciliation of management fees against fund terms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import (
    CHF_FLOWS,
    chf_flows,
    clean_code,
    divide_to_cents,
    multiples,
    named,
    total,
)
from fundkeel.models.valuations import DATE_ID_JOIN_KEYS, get_latest_valuations
from fundkeel.operators.running import with_running_totals


def compute_cost_drag(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Compute each fund's latest multiple gross and net of fees and expenses. Refunds reduce the costs."""
    cashflows = fact_cashflows.selectExpr(
        "fund_id", "date_id", "amount_chf", f"{clean_code('cashflow_type')} AS kind"
    )
    sum_exprs = {
        "fees_chf": total("-amount_chf", where="kind = 'FEE'"),
        "expenses_chf": total("-amount_chf", where="kind = 'EXPENSE'"),
        **CHF_FLOWS,
        **chf_flows("gross_", where="kind NOT IN ('FEE', 'EXPENSE')"),
    }
    return with_running_totals(
        get_latest_valuations(fact_nav, "date_id", "nav_amount_chf"),
        cashflows,
        ["fund_id"],
        DATE_ID_JOIN_KEYS,
        sum_exprs,
    ).select(
        "fund_id",
        "valuation_date",
        "fees_chf",
        "expenses_chf",
        *named(
            gross_multiple=multiples(
                paid="gross_paid_in_chf", returned="gross_distributions_chf"
            )["tvpi"],
            net_tvpi=multiples()["tvpi"],
            cost_drag="gross_multiple - net_tvpi",
        ),
    )


def reconcile_management_fees(
    dim_fund: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Compare booked management fees with those expected under the fund's terms, for each fund and year with a fee.

    Fees accrue daily on fund size from the first close, at one rate during the investment period and at
    another for the rest of the fund's life. Fund terms use a 365-day year.
    """
    booked_fees = (
        fact_cashflows.filter(
            f"{clean_code('cashflow_type')} = 'FEE' AND cashflow_date IS NOT NULL"
        )
        .groupBy("fund_id", *named(calendar_year="year(cashflow_date)"))
        .agg(*named(booked_fees=total("-amount")))
    )
    # In days since first close: fees accrue from ``starts`` to ``ends`` (exclusive); the rate changes at ``steps_down``.
    accrual_periods = booked_fees.join(
        dim_fund.filter("first_close_date IS NOT NULL"), "fund_id"
    ).select(
        "*",
        *named(
            starts="greatest(datediff(make_date(calendar_year, 1, 1), first_close_date), 0)",
            ends="least(datediff(make_date(calendar_year, 12, 31), first_close_date) + 1, 365L * fund_life_years)",
            steps_down="365L * investment_period_years",
            early_days="CAST(greatest(least(ends, steps_down) - starts, 0) AS DECIMAL(3,0))",
            late_days="CAST(greatest(ends - greatest(starts, steps_down), 0) AS DECIMAL(3,0))",
        ),
    )
    day_weighted_fees_expr = "fund_size * (mgmt_fee_rate_ip * early_days + mgmt_fee_rate_post_ip * late_days)"
    expected_fees_expr = divide_to_cents(
        day_weighted_fees_expr, "365", dividend_scale=8
    )
    return accrual_periods.select(
        "fund_id",
        "calendar_year",
        "booked_fees",
        *named(expected_fees=expected_fees_expr, gap="booked_fees - expected_fees"),
    )
