"""Projections of calls, distributions, NAV and unfunded commitment from historical rates by strategy and fund age."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import CHF_FLOWS, fraction, named, total
from fundkeel.models.valuations import filter_valid_dates
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import over, running_window
from fundkeel.operators.salting import HotKeys

_ROLL_FORWARD_SQL = """
    aggregate(years, named_struct('calls', 0D, 'distributions', 0D, 'nav', double(nav), 'unfunded', double(unfunded)),
        (before, rates) -> named_struct(
            'calls', rates.pace * before.unfunded,
            'distributions', rates.growth * (before.nav + rates.pace * before.unfunded) * rates.payout,
            'nav', rates.growth * (before.nav + rates.pace * before.unfunded) * (1 - rates.payout),
            'unfunded', (1 - rates.pace) * before.unfunded))"""


def project_cashflows(
    dim_fund: DataFrame,
    fact_nav: DataFrame,
    fact_cashflows: DataFrame,
    last_year: int,
    horizon_years: int,
) -> DataFrame:
    """Project yearly CHF calls, distributions, NAV and unfunded for each fund in ``dim_fund`` valued in ``last_year``.

    Each year, calls are ``pace`` times the unfunded commitment, NAV plus calls is multiplied by ``growth``, and the
    ``payout`` share of the result is distributed. Ages without history have no cash flows and leave NAV unchanged.
    """
    last_year = int(last_year)
    horizon_years = int(horizon_years)
    if horizon_years < 1:
        raise ValueError("A projection covers at least one year")
    funds = dim_fund.select("fund_id", "strategy", "vintage_year")
    year_end_balances = _get_year_end_balances(fact_nav, last_year).join(
        funds, "fund_id"
    )
    projection_years = (
        year_end_balances.filter(f"year = {last_year}")
        .selectExpr(
            "*",
            f"explode(sequence(year + 1, year + {horizon_years}, 1)) AS calendar_year",
        )
        .selectExpr("*", "bigint(calendar_year) - vintage_year AS age")
    )
    rates_expr = "struct(coalesce(pace, 0) AS pace, coalesce(growth, 1) AS growth, coalesce(payout, 0) AS payout)"
    return (
        HotKeys("strategy, age", projection_years)
        .lookup(
            projection_years,
            "fund_id",
            _compute_rates_by_age(year_end_balances, fact_cashflows),
        )
        .select(
            "*",
            *named(
                years=f"collect_list({rates_expr}) {running_window(['fund_id'], 'calendar_year')}"
            ),
        )
        .selectExpr("fund_id", "calendar_year", f"inline(array({_ROLL_FORWARD_SQL}))")
        .withColumnsRenamed(
            {
                name: f"{name}_chf"
                for name in ("calls", "distributions", "nav", "unfunded")
            }
        )
    )


def _get_year_end_balances(fact_nav: DataFrame, last_year: int) -> DataFrame:
    """Return the latest ``nav`` and ``unfunded`` per fund and year, floored at 0, with the prior row as ``opening``."""
    valuations = (
        filter_valid_dates(fact_nav)
        .selectExpr("*", "year(valuation_date) AS year")
        .filter(f"year <= {last_year}")
    )
    balance_columns = ["nav_amount_chf", "unfunded_commitment_chf"]
    return (
        get_latest_per_key(
            valuations,
            ["fund_id", "year"],
            ["valuation_date", "nav_id"],
            balance_columns,
        )
        .select(
            "fund_id",
            "year",
            *named(
                nav=f"greatest({balance_columns[0]}, 0)",
                unfunded=f"greatest({balance_columns[1]}, 0)",
            ),
        )
        .select(
            "*",
            *named(
                opening=f"lag(struct(year, nav, unfunded)) {over(['fund_id'], 'year')}"
            ),
        )
    )


def _compute_rates_by_age(
    year_end_balances: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Compute pooled pace, growth and payout by strategy and age, using fund years with a prior-year balance."""
    yearly_flows = fact_cashflows.groupBy(
        "fund_id", *named(year="year(cashflow_date)")
    ).agg(*named(**CHF_FLOWS))
    calls, distributions = map(total, CHF_FLOWS)
    return (
        year_end_balances.filter("opening.year = year - 1")
        .join(yearly_flows, ["fund_id", "year"], "left")
        .groupBy("strategy", *named(age="bigint(year) - vintage_year"))
        .agg(
            *named(
                pace=fraction(
                    f"least({calls}, sum(opening.unfunded))", "sum(opening.unfunded)"
                ),
                growth=fraction(
                    f"sum(nav) + {distributions}", f"sum(opening.nav) + {calls}"
                ),
                payout=fraction(distributions, f"sum(nav) + {distributions}"),
            )
        )
    )
