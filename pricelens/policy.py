"""Tunable constants of the price rule and of the cash-flow projection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PricingPolicy:
    """Weights and bounds of the guarded price rule.

    ``suggested = clamp((w_bench * b + w_own * avg) * (1 + k * (factor - 1)),
    floor * avg, cap * b)`` where ``b`` is the competitor mean, or our own mean
    price when no quote exists.
    """

    benchmark_weight: float = 0.6
    own_weight: float = 0.4
    demand_sensitivity: float = 0.1
    floor_ratio: float = 0.9
    cap_ratio: float = 1.1


@dataclass(frozen=True)
class CashflowPolicy:
    """Shape of the projected cash flows of a product.

    Period 0 is ``-outlay``; period ``t`` (1-based) brings
    ``revenue * (start + (t - 1) * step)``.
    """

    outlay: float = 1000.0
    periods: int = 5
    start: float = 0.8
    step: float = 0.05


# The standard revenue-shock grid: 0.50, 0.55, ..., 1.50.
SCENARIO_GRID = tuple(i / 20 for i in range(10, 31))
