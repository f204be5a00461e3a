"""Vectorized root finding for IRR tasks: find the rate at which the NPV of each series in a batch changes sign.

Cash flows with multiple sign changes can have several closely spaced roots. Newton's method from an initial
guess or a grid search may miss the desired root, so intervals are pruned using convexity bounds.

With ``x = ln(1 + rate)``, the log present values of the inflows and of the outflows are both convex in ``x``.
Their values and slopes at an interval's endpoints therefore determine whether they cross exactly once,
cannot cross, or the interval must be bisected. Working in log space also keeps discount factors over
centuries within floating-point range.

This module imports nothing from fundkeel because it is pickled by value and sent to the executors.
"""

from __future__ import annotations

import numpy as np

LOWEST_RATE = -0.9999
GUESS = 0.1
HIGHEST_RATE = 100.0

_KNOTS = np.log1p([LOWEST_RATE, GUESS - 0.3, GUESS, GUESS + 0.3, HIGHEST_RATE])
_MIN_INTERVAL_WIDTH = 1e-8
_TANGENT_ROOT_RADIUS = 1e-4
_TOLERANCE = 1e-12
_MAX_NEWTON_STEPS = 80
_TERMS_PER_PASS = 1 << 16


class _CashflowLeg:
    """Either the inflows or the outflows of every series, as absolute amounts and times in years, sorted by time."""

    def __init__(
        self,
        series: np.ndarray,
        years: np.ndarray,
        abs_amounts: np.ndarray,
        series_count: int,
    ) -> None:
        self.years, self.sizes = years, abs_amounts
        self.counts = np.bincount(series, minlength=series_count)
        self.starts = np.cumsum(self.counts) - self.counts

    def log_value(self, series: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Compute the log present value and its slope for each (series, ``x``) pair, in chunks of bounded size."""
        chunk_ids = np.cumsum(self.counts[series]) // _TERMS_PER_PASS
        split_idx = np.flatnonzero(np.diff(chunk_ids)) + 1
        return np.concatenate(
            [
                self._pass(*chunk)
                for chunk in zip(np.split(series, split_idx), np.split(x, split_idx))
            ]
        )

    def _pass(self, series: np.ndarray, x: np.ndarray) -> np.ndarray:
        starts = self.starts[series]
        counts = self.counts[series]
        offsets = np.cumsum(counts) - counts
        term_idx = np.arange(counts.sum()) + np.repeat(starts - offsets, counts)
        # Discount relative to the term with the largest factor, so exponents are at most zero and cannot overflow.
        origin = self.years[np.where(x >= 0, starts, starts + counts - 1)]
        years = self.years[term_idx] - np.repeat(origin, counts)
        discounted_amounts = self.sizes[term_idx] * np.exp(
            years * np.repeat(-x, counts)
        )
        present_value = np.add.reduceat(discounted_amounts, offsets)
        duration = np.add.reduceat(discounted_amounts * years, offsets) / present_value
        return np.column_stack(
            [np.log(present_value) - x * origin, -(duration + origin)]
        )


class _PresentValueCurves:
    """Log present value curves for both legs of every series. ``probe`` returns shape (points, leg, value or slope)."""

    def __init__(
        self, lengths: np.ndarray, days: np.ndarray, amounts: np.ndarray
    ) -> None:
        series = np.repeat(np.arange(len(lengths)), lengths)
        years = (days - days[np.repeat(np.cumsum(lengths) - lengths, lengths)]) / 365.0
        day_starts = np.flatnonzero(
            (np.diff(series, prepend=-1) != 0) | (np.diff(days, prepend=0) != 0)
        )
        series, years, net_amounts = (
            series[day_starts],
            years[day_starts],
            np.add.reduceat(amounts, day_starts),
        )
        self.legs = [
            _CashflowLeg(
                series[mask], years[mask], np.abs(net_amounts[mask]), len(lengths)
            )
            for mask in (net_amounts > 0, net_amounts < 0)
        ]
        self.solvable = np.flatnonzero(
            (self.legs[0].counts > 0) & (self.legs[1].counts > 0)
        )

    def probe(self, series: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.stack([leg.log_value(series, x) for leg in self.legs], axis=1)


def _npv_gap(evaluation: np.ndarray) -> np.ndarray:
    """Return the log present value of inflows minus that of outflows, which has the same sign as the NPV."""
    return evaluation[:, 0, 0] - evaluation[:, 1, 0]


def _is_monotone(eval_low: np.ndarray, eval_high: np.ndarray) -> np.ndarray:
    """Check for disjoint leg slope ranges, which imply a monotone gap. By convexity, the endpoints bound each range."""
    return (eval_low[:, 0, 1] > eval_high[:, 1, 1]) | (
        eval_low[:, 1, 1] > eval_high[:, 0, 1]
    )


def _has_no_crossing(
    width: np.ndarray, eval_low: np.ndarray, eval_high: np.ndarray
) -> np.ndarray:
    """Check whether the upper leg's endpoint tangents, which bound it from below, stay above the lower leg's chord."""
    row_idx = np.arange(len(width))
    upper_leg = (_npv_gap(eval_low) <= 0).astype(int)
    chord_slope = (
        eval_high[row_idx, 1 - upper_leg, 0] - eval_low[row_idx, 1 - upper_leg, 0]
    ) / width
    root_free_width_low = np.abs(_npv_gap(eval_low)) / np.maximum(
        chord_slope - eval_low[row_idx, upper_leg, 1], 1e-100
    )
    root_free_width_high = np.abs(_npv_gap(eval_high)) / np.maximum(
        eval_high[row_idx, upper_leg, 1] - chord_slope, 1e-100
    )
    return root_free_width_low + root_free_width_high > width


def _refine_roots(
    curves: _PresentValueCurves,
    series: np.ndarray,
    x_neg: np.ndarray,
    x_pos: np.ndarray,
) -> np.ndarray:
    """Run Newton's method between ``x_neg`` (negative NPV) and ``x_pos`` (positive NPV). Tangent roots yield NaN."""
    x = (x_neg + x_pos) / 2
    slope = np.zeros(len(series))
    active_idx = np.arange(len(series))
    for _ in range(_MAX_NEWTON_STEPS):
        if not len(active_idx):
            break
        x_current = x[active_idx]
        evaluation = curves.probe(series[active_idx], x_current)
        gap, slope[active_idx] = (
            _npv_gap(evaluation),
            evaluation[:, 0, 1] - evaluation[:, 1, 1],
        )
        x_neg[active_idx], x_pos[active_idx] = np.where(
            gap > 0, x_neg[active_idx], x_current
        ), np.where(gap > 0, x_current, x_pos[active_idx])
        with np.errstate(divide="ignore", invalid="ignore"):
            x_newton = x_current - gap / slope[active_idx]
        in_bracket = (x_newton - x_neg[active_idx]) * (
            x_newton - x_pos[active_idx]
        ) <= 0
        x[active_idx] = np.where(
            in_bracket, x_newton, (x_neg[active_idx] + x_pos[active_idx]) / 2
        )
        active_idx = active_idx[np.abs(x[active_idx] - x_current) > _TOLERANCE]
    # Rounding error can cause a spurious sign change at a tangent root, so check the sign on both sides.
    flat_idx = np.flatnonzero(np.abs(slope) < 1e-6)
    left_gap, right_gap = (
        _npv_gap(curves.probe(series[flat_idx], x[flat_idx] + offset))
        for offset in (-_TANGENT_ROOT_RADIUS, _TANGENT_ROOT_RADIUS)
    )
    x[flat_idx[left_gap * right_gap > 0]] = np.nan
    return x


def nearest_rates(
    lengths: np.ndarray, days: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """For each series, return the rate nearest ``GUESS`` at which its NPV changes sign, or NaN if there is none.

    ``days`` and ``amounts`` hold the concatenated series, each sorted by day. ``lengths`` gives their lengths.
    """
    curves = _PresentValueCurves(lengths, days, amounts)
    rates = np.full(len(lengths), np.nan)
    best_distances = np.full(len(lengths), np.inf)

    solvable_count = len(curves.solvable)
    series = np.tile(curves.solvable, len(_KNOTS))
    knots = np.repeat(_KNOTS, solvable_count)
    evaluations = curves.probe(series, knots)
    interval_count = len(series) - solvable_count
    series = series[:interval_count]
    low = knots[:interval_count]
    high = knots[solvable_count:]
    eval_low = evaluations[:interval_count]
    eval_high = evaluations[solvable_count:]

    while len(series):
        positive_at_high = _npv_gap(eval_high) > 0
        has_sign_change = (_npv_gap(eval_low) > 0) != positive_at_high
        is_resolved = _is_monotone(eval_low, eval_high) | (
            high - low < _MIN_INTERVAL_WIDTH
        )

        has_root = has_sign_change & is_resolved
        root_series = series[has_root]
        x_neg = np.where(positive_at_high, low, high)[has_root]
        x_pos = np.where(positive_at_high, high, low)[has_root]
        roots = np.expm1(_refine_roots(curves, root_series, x_neg, x_pos))
        np.fmin.at(best_distances, root_series, np.abs(roots - GUESS))
        is_nearest = np.abs(roots - GUESS) == best_distances[root_series]
        rates[root_series[is_nearest]] = roots[is_nearest]

        could_be_nearer = (
            np.maximum(np.expm1(low) - GUESS, GUESS - np.expm1(high))
            < best_distances[series]
        )
        should_bisect = (
            ~is_resolved
            & could_be_nearer
            & (has_sign_change | ~_has_no_crossing(high - low, eval_low, eval_high))
        )
        mid = (low[should_bisect] + high[should_bisect]) / 2
        eval_mid = curves.probe(series[should_bisect], mid)
        series = np.tile(series[should_bisect], 2)
        low = np.concatenate([low[should_bisect], mid])
        eval_low = np.concatenate([eval_low[should_bisect], eval_mid])
        high = np.concatenate([mid, high[should_bisect]])
        eval_high = np.concatenate([eval_mid, eval_high[should_bisect]])
    return rates
