"""Intermediate models: staged cash flows prepared for J-curves, multiples and rates of return."""

from __future__ import annotations

from fundkeel.functions import (
    aliased,
    as_total,
    comma_list,
    total_distributed,
    total_paid_in,
)
from fundkeel.models.valuations import DATE_JOIN_KEYS
from fundkeel.operators.relations import Relation, relational
from fundkeel.operators.running import running_window, with_totals
from fundkeel.operators.salting import HotKeys, bundled, unbundled

ACTUAL_CASHFLOW = "ACTUAL_CASHFLOW"
TERMINAL_NAV = "TERMINAL_NAV"

# Performance snapshot columns. Reports depend on this order.
SNAPSHOT_COLUMNS = """
    nav_id fund_id fund_code valuation_date_key valuation_date quarter_end quarter_sequence
    fund_name vintage_year strategy sub_strategy geography manager fund_status
    currency fund_size nav_amount unfunded_commitment
    cumulative_paid_in cumulative_distributions cumulative_net_cashflow
    fund_size_chf_final_close fx_rate_to_chf nav_amount_chf unfunded_commitment_chf
    cumulative_paid_in_chf cumulative_distributions_chf cumulative_net_cashflow_chf
    valuation_status
""".split()


@relational
def with_fund_names(rows: Relation, stg_funds: Relation) -> str:
    """Add fund name and vintage year. The fund master grows with the data, so Spark decides whether to broadcast it."""
    return f"SELECT * FROM {rows} LEFT JOIN (SELECT fund_id, fund_name, vintage_year FROM {stg_funds}) USING (fund_id)"


@relational
def int_fund_cashflows(stg_cashflows: Relation, stg_funds: Relation) -> str:
    """Return every cash flow with its fund name, vintage year and native-currency amount, signed as stored."""
    return f"""
        SELECT cashflow_id, fund_id, fund_name, vintage_year, cashflow_date, cashflow_type, amount AS signed_amount
        FROM {with_fund_names(stg_cashflows, stg_funds)}"""


@relational
def jcurves(cashflows: Relation) -> str:
    """Compute each fund's daily and cumulative net cash flow in native currency. Null dates form one row, sorted first.

    Aggregating before the window limits each fund's partition to one row per day.
    """
    return f"""
        SELECT *, sum(net_cashflow_amount) {running_window(["fund_id"], "cashflow_date NULLS FIRST")} AS cumulative_net_cashflow
        FROM (SELECT fund_id, cashflow_date, {as_total("sum(amount)")} AS net_cashflow_amount
              FROM {cashflows} GROUP BY fund_id, cashflow_date)"""


@relational
def int_fund_cashflows_cumulative(stg_cashflows: Relation, stg_funds: Relation) -> str:
    """Return the J-curves with fund names, which are joined last, while the rows are still partitioned by fund."""
    return f"""
        SELECT fund_id, fund_name, vintage_year, cashflow_date, net_cashflow_amount, cumulative_net_cashflow
        FROM {with_fund_names(jcurves(stg_cashflows), stg_funds)}"""


@relational
def with_flows_to_date(
    valuations: Relation, cashflows: Relation, times: tuple[str, str]
) -> str:
    """Add cumulative paid-in, distributions and net cash flow to every valuation, in native currency and CHF."""
    sum_exprs, net_exprs = {}, {}
    for suffix in ("", "_chf"):
        sum_exprs[f"cumulative_paid_in{suffix}"] = total_paid_in(f"amount{suffix}")
        sum_exprs[f"cumulative_distributions{suffix}"] = total_distributed(
            f"amount{suffix}"
        )
        net_exprs[f"cumulative_net_cashflow{suffix}"] = (
            f"cumulative_distributions{suffix} - cumulative_paid_in{suffix}"
        )
    return f"SELECT *, {aliased(**net_exprs)} FROM {with_totals(valuations, cashflows, ['fund_id'], times, sum_exprs)}"


@relational
def int_fund_performance_snapshots(
    stg_nav: Relation, stg_cashflows: Relation, stg_funds: Relation
) -> str:
    """Return every valuation with its fund attributes and cumulative cash flows as of the valuation date."""
    return f"""
        SELECT {comma_list(SNAPSHOT_COLUMNS)}
        FROM {with_flows_to_date(stg_nav, stg_cashflows, DATE_JOIN_KEYS)}
        LEFT JOIN (SELECT * EXCEPT (fund_code), status AS fund_status FROM {stg_funds}) USING (fund_id)"""


@relational
def irr_series_rows(valuations: Relation, pairs: Relation) -> str:
    """Return each valuation's cash flows to date and terminal NAV. ``pairs`` is valuations joined to flows by fund."""
    valuation_columns = (
        "nav_id, fund_id, fund_name, vintage_year, valuation_date, quarter_sequence"
    )
    return f"""
        SELECT {valuation_columns}, cashflow_date AS irr_event_date, amount_chf AS irr_cashflow_amount_chf,
               '{ACTUAL_CASHFLOW}' AS irr_row_type
        FROM {pairs} WHERE cashflow_date <= valuation_date
        UNION ALL
        SELECT {valuation_columns}, valuation_date, nav_amount_chf, '{TERMINAL_NAV}' FROM {valuations}"""


@relational
def int_fund_irr_inputs(
    stg_nav: Relation, stg_cashflows: Relation, stg_funds: Relation
) -> str:
    """Build each valuation's dated CHF series for a BI tool's XIRR: all cash flows to date, then the NAV.

    The result repeats each cash flow for every later valuation of its fund, so large funds are salted across many
    tasks. The library's own IRR jobs use daily net cash flows and never build this model.
    """
    valuations = with_fund_names(stg_nav, stg_funds)
    flows = bundled(stg_cashflows, "fund_id, cashflow_date, amount_chf")
    hot_funds = HotKeys("fund_id", stg_cashflows, stg_nav)
    pairs = hot_funds.fan_out(
        flows, "cashflow_date, amount_chf, bundle", valuations, "nav_id"
    )
    return irr_series_rows(valuations, unbundled(pairs))
