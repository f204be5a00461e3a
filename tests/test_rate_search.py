"""Tests for the IRR solver on cash flow series constructed from known roots."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundkeel.operators.rate_search import nearest_rates


def solve_irr(days, amounts) -> float | None:
    (rate,) = nearest_rates(
        np.array([len(days)]), np.array(days, dtype=int), np.array(amounts, dtype=float)
    )
    return None if np.isnan(rate) else rate


def yearly_with_roots(rates) -> tuple[list[int], np.ndarray]:
    amounts = np.poly([1 + rate for rate in rates]) * -1000
    return [365 * year for year in range(len(amounts))], amounts


def test_matches_spreadsheet_xirr_example():
    dates = [(2008, 1, 1), (2008, 3, 1), (2008, 10, 30), (2009, 2, 15), (2009, 4, 1)]
    days = [dt.date(*date).toordinal() for date in dates]
    assert solve_irr(days, [-10_000, 2_750, 4_250, 3_250, 2_750]) == pytest.approx(
        0.373362535, abs=1e-8
    )


@pytest.mark.parametrize(
    ("roots", "wanted"),
    [
        ([0.0], 0.0),
        ([0.1], 0.1),
        ([-0.9998], -0.9998),
        ([99.0], 99.0),
        ([-0.05, 0.26], -0.05),
        ([-0.07, 0.26], 0.26),
        ([0.5, 0.50001], 0.5),
        ([0.12, 0.1201, 3.0], 0.12),
        ([0.15, 0.15, 2.0], 2.0),
        ([-0.9, 1.2, 40.0], -0.9),
    ],
)
def test_finds_nearest_root_with_sign_change(roots, wanted):
    assert solve_irr(*yearly_with_roots(roots)) == pytest.approx(
        wanted, rel=1e-7, abs=1e-10
    )


@pytest.mark.parametrize("roots", [[101.0], [-0.99999], [0.1, 0.1], [0.37, 0.37]])
def test_no_irr_for_roots_out_of_range_or_without_sign_change(roots):
    assert solve_irr(*yearly_with_roots(roots)) is None


@pytest.mark.parametrize(
    ("days", "amounts"),
    [
        ([], []),
        ([5], [-1]),
        ([5, 5], [-1, 2]),
        ([1, 9], [-1, -2]),
        ([1, 9], [-1, 0]),
        ([1, 9, 9], [-1, 5, -5]),
    ],
)
def test_no_irr_without_both_inflows_and_outflows_after_netting(days, amounts):
    assert solve_irr(days, amounts) is None


def test_long_time_span_does_not_overflow():
    assert solve_irr([0, 365 * 8_000], [-1, 2]) == pytest.approx(2 ** (1 / 8_000) - 1)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-90, 400), min_size=1, max_size=4, unique=True),
        min_size=1,
        max_size=20,
    )
)
def test_batched_series_are_solved_independently(batch):
    root_sets = [[(percent + 0.3) / 100 for percent in percents] for percents in batch]
    days, amounts = zip(*map(yearly_with_roots, root_sets))
    rates = nearest_rates(
        np.array([len(series) for series in days]),
        np.concatenate(days),
        np.concatenate(amounts),
    )
    assert rates == pytest.approx(
        [min(roots, key=lambda root: abs(root - 0.1)) for roots in root_sets], rel=1e-6
    )
