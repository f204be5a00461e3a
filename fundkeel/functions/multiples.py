"""Shared definitions of the paid-in multiples for funds, investors and pools."""

from __future__ import annotations

from fundkeel.functions.money import ratio, total_distributed, total_paid_in


def chf_flows(prefix: str = "", where: str = "true") -> dict[str, str]:
    """Build CHF paid-in and distribution aggregates. Flows are classified by sign, so fees count as paid in."""
    return {
        f"{prefix}paid_in_chf": total_paid_in("amount_chf", where),
        f"{prefix}distributions_chf": total_distributed("amount_chf", where),
    }


CHF_FLOWS = chf_flows()


def multiples(
    value: str = "nav_amount_chf",
    paid: str = "paid_in_chf",
    returned: str = "distributions_chf",
) -> dict[str, str]:
    """Build the ratios of distributions (DPI), residual value (RVPI) and total value (TVPI) to paid-in capital."""
    return {
        "dpi": ratio(returned, paid),
        "rvpi": ratio(value, paid),
        "tvpi": ratio(f"{value} + {returned}", paid),
    }


def breaks_even(
    value: str = "nav_amount_chf",
    paid: str = "paid_in_chf",
    returned: str = "distributions_chf",
) -> str:
    """Check whether paid-in capital is positive and covered by residual value plus distributions. Never null."""
    return f"coalesce({paid} > 0 AND {value} + {returned} >= {paid}, false)"
