"""Currency conversion at daily market rates: cash flows at their payment date, NAVs at their valuation date."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import (
    as_total,
    clean_code,
    date_from_key,
    divide_to_cents,
    multiples,
    named,
    total,
    total_distributed,
    total_paid_in,
)
from fundkeel.models.valuations import (
    DATE_JOIN_KEYS,
    filter_valid_dates,
    get_latest_valuations,
)
from fundkeel.operators.running import over, with_totals

# Bin size for the range join: a row is compared only with rates whose validity interval overlaps its date block.
DAYS_PER_BLOCK = 8


def get_daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Return one rate to CHF per currency and day: the positive rate with the highest ``fx_rate_id``."""
    quotes = fx_rates.select(
        "fx_rate_id",
        "fx_rate",
        *named(quoted=clean_code("from_currency"), rate_date=date_from_key("date_key")),
    ).filter(
        f"{clean_code('to_currency')} = 'CHF' AND fx_rate > 0 AND rate_date IS NOT NULL"
    )
    return quotes.groupBy("quoted", "rate_date").agg(
        *named(rate="max_by(fx_rate, fx_rate_id)")
    )


def with_rate_to_chf(
    df: DataFrame, fx_rates: DataFrame, currency_expr: str, date_expr: str
) -> DataFrame:
    """Add ``rate`` and ``rate_date`` with an as-of join on ``currency_expr`` and ``date_expr``, with no lookback limit.

    The rate for CHF is 1. Both columns are null if no rate matches. The rate table scales with the date range
    rather than with ``df``, so it is small enough for Spark to broadcast and ``df`` is not shuffled.
    """

    def block_expr(day_expr: str) -> str:
        return f"floor(unix_date({day_expr}) / {DAYS_PER_BLOCK})"

    # Dates after the latest quote are clamped to its block.
    last_quote_date = fx_rates.selectExpr(f"max({date_from_key('date_key')})").scalar()
    rate_intervals = (
        get_daily_rates(fx_rates)
        .selectExpr(
            "*", f"lead(rate_date) {over(['quoted'], 'rate_date')} AS replaced_on"
        )
        .withColumn("last_quote", last_quote_date)
        .selectExpr(
            "quoted",
            "rate",
            "rate_date",
            "replaced_on",
            f"explode(sequence({block_expr('rate_date')}, {block_expr('coalesce(replaced_on, last_quote)')})) AS block",
        )
    )
    join_condition = f"""quoted = {currency_expr} AND block = {block_expr(f"least({date_expr}, last_quote)")}
                AND rate_date <= {date_expr} AND (replaced_on IS NULL OR {date_expr} < replaced_on)"""
    return (
        df.withColumn("last_quote", last_quote_date)
        .join(rate_intervals, F.expr(join_condition), "left")
        .selectExpr(
            *df.columns,
            f"if({currency_expr} = 'CHF', {date_expr}, rate_date) AS rate_date",
            f"if({currency_expr} = 'CHF', 1, rate) AS rate",
        )
    )


def convert_from_chf(amount_expr: str) -> str:
    """Return SQL that converts a CHF amount at the row's ``rate``, to the cent. A rate of 1 skips the division."""
    return f"if(rate = 1, {amount_expr}, {divide_to_cents(amount_expr, 'rate')})"


def revalue_flows_at_market_rates(
    fact_cashflows: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Convert deduplicated cash flows to CHF at daily market rates and add the difference from the booked amount."""
    flows = fact_cashflows.selectExpr(
        "cashflow_id",
        "cashflow_date",
        f"{clean_code('currency')} AS currency",
        "amount",
        "amount_chf",
    ).distinct()
    return with_rate_to_chf(flows, fx_rates, "currency", "cashflow_date").select(
        "cashflow_id",
        "cashflow_date",
        "currency",
        "amount",
        "rate_date",
        *named(
            reference_rate="rate",
            converted_chf=as_total("amount * rate"),
            difference_chf="amount_chf - converted_chf",
        ),
    )


def compute_currency_exposure(fact_nav: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Sum the funds' latest NAV and unfunded commitment per currency, as booked in CHF and at the latest market rate.

    ``revaluation_chf`` is the FX gain or loss on the NAV since it was reported.
    """
    amount_cols = [
        "nav_amount",
        "unfunded_commitment",
        "nav_amount_chf",
        "unfunded_commitment_chf",
    ]
    latest_navs = get_latest_valuations(fact_nav, "currency", *amount_cols).withColumn(
        "currency", F.expr(clean_code("currency"))
    )
    return (
        with_rate_to_chf(latest_navs, fx_rates, "currency", "DATE'9999-12-31'")
        .groupBy("currency", "rate")
        .agg(
            *named(
                fund_count="count(*)",
                **{name: total(name) for name in amount_cols},
                market_nav_chf=f"sum({as_total('nav_amount * rate')})",
                market_unfunded_chf=f"sum({as_total('unfunded_commitment * rate')})",
            )
        )
        .selectExpr("*", "market_nav_chf - nav_amount_chf AS revaluation_chf")
    )


def restate_performance(
    fact_nav: DataFrame, fact_cashflows: DataFrame, fx_rates: DataFrame, currency: str
) -> DataFrame:
    """Restate NAV, paid-in, distributions and TVPI in ``currency`` for every dated valuation.

    Metric columns are suffixed with the currency code. Flows dated before the currency's first rate are ignored.
    """
    if not re.fullmatch("[A-Za-z]{3}", currency):
        raise ValueError(f"A currency code has three letters, unlike {currency!r}")
    currency_expr = f"'{currency.upper()}'"
    rates = fx_rates.filter(f"{clean_code('from_currency')} = {currency_expr}")
    nav_col, paid_in_col, dist_col, tvpi_col = (
        f"{name}_{currency.lower()}"
        for name in ("nav", "paid_in", "distributions", "tvpi")
    )

    def convert_amount(
        df: DataFrame, date_col: str, amount_col: str, alias: str
    ) -> DataFrame:
        return with_rate_to_chf(df, rates, currency_expr, date_col).selectExpr(
            "*", f"{convert_from_chf(amount_col)} AS {alias}"
        )

    flows = convert_amount(fact_cashflows, "cashflow_date", "amount_chf", "flow")
    sums = {paid_in_col: total_paid_in("flow"), dist_col: total_distributed("flow")}
    positions = with_totals(
        filter_valid_dates(fact_nav), flows, ["fund_id"], DATE_JOIN_KEYS, sums
    )
    return convert_amount(
        positions, "valuation_date", "nav_amount_chf", nav_col
    ).select(
        "nav_id",
        "fund_id",
        "valuation_date",
        nav_col,
        *sums,
        *named(**{tvpi_col: multiples(nav_col, paid_in_col, dist_col)["tvpi"]}),
    )
