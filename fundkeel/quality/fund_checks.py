"""Fund-level data quality checks on commitments, cash flows and valuation sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import as_total, clean_code, comma_list, named, quarter_index
from fundkeel.operators.salting import HotKeys

# Declared shares have nine decimal places.
SHARE_TOLERANCE = "0.000000001"


def check_commitment_totals(
    dim_fund: DataFrame, fact_commitments: DataFrame
) -> DataFrame:
    """Reconcile each fund's commitments to its size, and count those whose declared share and amount disagree."""
    fund_sizes = dim_fund.select("fund_id", "fund_size")
    # Multiply by the fund size instead of dividing by it, to avoid rounding in the share comparison.
    declared_amount = "CAST(commitment_pct_of_fund * fund_size AS DECIMAL(37,12))"
    is_share_mismatch = f"abs({declared_amount} - commitment_amount) > {SHARE_TOLERANCE} * abs(fund_size)"
    commitment_totals = (
        HotKeys("fund_id", fact_commitments)
        .lookup(fact_commitments, "commitment_id", fund_sizes)
        .groupBy("fund_id")
        .agg(
            *named(
                rows="count(*)",
                amount="sum(commitment_amount)",
                wrong_shares=f"count_if({is_share_mismatch})",
            )
        )
    )
    return fund_sizes.join(commitment_totals, "fund_id", "full").select(
        "fund_id",
        "fund_size",
        *named(
            commitment_rows="coalesce(rows, 0)",
            committed_amount=as_total("coalesce(amount, 0)"),
            gap="committed_amount - fund_size",
            wrong_share_rows="if(fund_size <> 0, coalesce(wrong_shares, 0), NULL)",
            check_status="""CASE WHEN fund_size IS NULL THEN 'UNKNOWN_FUND'
                                 WHEN commitment_rows = 0 THEN 'NO_COMMITMENTS'
                                 WHEN gap < 0 THEN 'UNDER'
                                 WHEN gap > 0 THEN 'OVER'
                                 WHEN wrong_share_rows > 0 THEN 'WRONG_SHARE'
                                 ELSE 'OK' END""",
        ),
    )


def find_suspicious_cashflows(
    fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Return one row per suspicious cash flow and ``finding``. Duplicate cash flows are reported once.

    The models take a cash flow's sign as given and sum native amounts regardless of currency. That is correct
    for a refund or reversal but not for a data entry error, so these cash flows are flagged for review.
    """
    type_expr = clean_code("cashflow_type")
    expected_sign = f"CASE WHEN {type_expr} = 'DISTRIBUTION' THEN 1 WHEN {type_expr} IN ('CALL', 'FEE', 'EXPENSE') THEN -1 END"
    rules = {
        "SIGN_AGAINST_TYPE": f"signum(amount) * {expected_sign} < 0",
        "CHF_SIGN_DIFFERS": "signum(amount) * signum(amount_chf) < 0",
        "NOT_FUND_CURRENCY": f"{clean_code('currency')} <> {clean_code('base_currency')}",
        "BEFORE_FIRST_CLOSE": "cashflow_date < first_close_date",
    }
    finding_exprs = comma_list(
        f"if({condition}, '{finding}', NULL)" for finding, condition in rules.items()
    )
    cashflow_cols = [
        "cashflow_id",
        "fund_id",
        "cashflow_date",
        "cashflow_type",
        "amount",
        "currency",
        "amount_chf",
    ]
    flagged = fact_cashflows.join(dim_fund, "fund_id", "left").selectExpr(
        *cashflow_cols, f"explode(array({finding_exprs})) AS finding"
    )
    return flagged.filter("finding IS NOT NULL").distinct()


def check_valuation_sequence(fact_nav: DataFrame) -> DataFrame:
    """Check that each fund has exactly one valuation per quarter since its first, numbered consecutively from 1."""
    fund_quarters = (
        fact_nav.groupBy("fund_id", *named(quarter=quarter_index("valuation_date")))
        .agg(
            *named(
                rows="count(*)",
                numbered="max_by(quarter_sequence, struct(date_id, nav_id))",
            )
        )
        .selectExpr(
            "*", "quarter - min(quarter) OVER (PARTITION BY fund_id) + 1 AS expected"
        )
    )
    report = fund_quarters.groupBy("fund_id").agg(
        *named(
            nav_rows="sum(rows)",
            unreal_rows="sum(if(quarter IS NULL, rows, 0))",
            reported_quarters="count(quarter)",
            surplus_rows="sum(if(quarter IS NULL, 0, rows - 1))",
            missing_quarters="coalesce(max(expected), 0) - count(quarter)",
            wrong_sequence_rows="count_if(quarter IS NOT NULL AND NOT (numbered <=> expected))",
        )
    )
    return report.selectExpr(
        "*",
        "unreal_rows + surplus_rows + missing_quarters + wrong_sequence_rows = 0 AS passed",
    )
