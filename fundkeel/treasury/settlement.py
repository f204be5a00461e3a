"""Settlement metrics based on the notice, due and payment dates of cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import CHF_FLOWS, clean_code, named, total
from fundkeel.operators.periods import carry_forward
from fundkeel.operators.ranks import histogram_rank_exprs, median_from_ranks
from fundkeel.operators.running import running_window


def aggregate_flows_by_date_role(
    fact_cashflows: DataFrame, dim_date: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Aggregate monthly CHF flows per strategy for each of the three date roles. Grand totals match across roles."""
    unpivot_expr = "stack(3, 'transaction', date_id, 'notice', notice_date_id, 'due', due_date_id) AS (date_role, date_id)"
    return (
        fact_cashflows.join(dim_fund, "fund_id", "left")
        .selectExpr(unpivot_expr, "strategy", "amount_chf")
        .groupBy("date_role", "strategy", "date_id")
        .agg(*named(rows="count(*)", **CHF_FLOWS))
        .join(dim_date, "date_id", "left")
        .groupBy("date_role", "strategy", "year_quarter", "year_month")
        .agg(*named(flow_rows="sum(rows)", **{name: total(name) for name in CHF_FLOWS}))
        .selectExpr("*", "distributions_chf - paid_in_chf AS net_cashflow_chf")
    )


def compute_timeliness(fact_cashflows: DataFrame) -> DataFrame:
    """Compute notice period and late payment statistics per fund and cash flow type, for flows with all three dates.

    The median is exact. It is computed from a histogram of notice days, which stays small regardless of flow count.
    """
    group_cols = ["fund_id", "cashflow_type"]
    histogram = (
        fact_cashflows.selectExpr(
            *group_cols,
            "amount_chf",
            "datediff(due_date, notice_date) AS notice_days",
            "datediff(cashflow_date, due_date) AS days_late",
        )
        .groupBy(*group_cols, "notice_days")
        .agg(
            *named(
                ties="count(days_late)",
                late="count_if(days_late > 0)",
                days_late="max(days_late)",
                late_amount=total("abs(amount_chf)", where="days_late > 0"),
            )
        )
        .filter("notice_days IS NOT NULL AND ties > 0")
    )
    return (
        histogram.select("*", *named(**histogram_rank_exprs(group_cols, "notice_days")))
        .groupBy(*group_cols)
        .agg(
            *named(
                flow_rows="sum(ties)",
                late_rows="sum(late)",
                notice_after_due_rows="sum(if(notice_days < 0, ties, 0))",
                median_notice_days=median_from_ranks("notice_days"),
                max_days_late="greatest(max(days_late), 0)",
                late_amount_chf=total("late_amount"),
            )
        )
    )


def open_calls(fact_cashflows: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return announced but unpaid capital calls and their overdue amount, per calendar day and currency.

    To avoid exploding each call into one row per day, a call emits deltas: it is added to the totals on its notice
    date, added to the overdue amount the day after its due date, and subtracted from both on its payment date.
    """
    calls = fact_cashflows.filter("amount < 0 AND notice_date < cashflow_date").select(
        "fund_id",
        *named(
            currency=clean_code("currency"),
            size="-amount",
            opens="unix_date(notice_date)",
            closes="unix_date(cashflow_date)",
            overdue_from="if(due_date IS NULL, NULL, greatest(unix_date(due_date) + 1, opens))",
            overdue_size="if(overdue_from < closes, size, 0)",
        ),
    )
    deltas_expr = """inline(array(
        struct(opens AS day, 1 AS calls, size AS open_amount, 0 AS overdue_amount),
        struct(overdue_from AS day, 0 AS calls, 0 AS open_amount, overdue_size AS overdue_amount),
        struct(closes AS day, -1 AS calls, -size AS open_amount, -overdue_size AS overdue_amount)))"""
    amount_cols = ["open_amount", "overdue_amount"]
    fund_deltas = (
        calls.selectExpr("currency", "fund_id", deltas_expr)
        .filter("calls <> 0 OR overdue_amount <> 0")
        .groupBy("currency", "fund_id", "day")
        .agg(
            *named(
                open_calls="sum(calls)",
                **{name: f"sum({name})" for name in amount_cols},
            )
        )
        .selectExpr(
            "*",
            f"sum(open_calls) {running_window(['currency', 'fund_id'], 'day')} AS now_open",
        )
        .selectExpr(
            "*", "int(now_open > 0) - int(now_open - open_calls > 0) AS calling_funds"
        )
    )
    balance_cols = ["open_calls", "calling_funds", *amount_cols]
    calendar = dim_date.selectExpr("unix_date(full_date) AS day", "full_date")
    daily_balances = carry_forward(
        fund_deltas, ["currency"], "day", balance_cols, calendar=calendar
    )
    return daily_balances.filter("open_calls > 0").select(
        "full_date", "currency", *balance_cols
    )
