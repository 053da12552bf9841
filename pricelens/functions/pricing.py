"""The steps of the guarded price rule as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.policy import PricingPolicy

DEFAULT_POLICY = PricingPolicy()


def demand_factor(demand: Column, category_mean: Column) -> Column:
    """``demand / mean``, dividing by 1 where the category mean is 0.

    A zero mean therefore gives a factor of 0 for zero demand, not a neutral 1.
    NULL when either operand is NULL.
    """
    return demand / F.when(category_mean == 0, F.lit(1.0)).otherwise(category_mean)


def benchmark_price(competitor: Column, own: Column) -> Column:
    """The competitor mean, or our own mean price when there is no quote."""
    return F.coalesce(competitor, own)


def blended_price(benchmark: Column, own: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    """``benchmark * w_bench + own * w_own``."""
    return benchmark * F.lit(policy.benchmark_weight) + own * F.lit(policy.own_weight)


def demand_adjust(base: Column, factor: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    """``base * (1 + k * (factor - 1))``: a small move around the category mean."""
    return base * (F.lit(1.0) + F.lit(policy.demand_sensitivity) * (factor - F.lit(1.0)))


def price_floor(own: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    """Lower guardrail, ``own * 0.9`` by default."""
    return own * F.lit(policy.floor_ratio)


def price_cap(benchmark: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    """Upper guardrail, ``benchmark * 1.1`` by default."""
    return benchmark * F.lit(policy.cap_ratio)


def clamp_price(x: Column, floor: Column, cap: Column) -> Column:
    """Apply the floor, then the cap.

    When the floor lies above the cap the cap wins, so the result ends below the
    floor. A NULL bound is no bound; a NULL price stays NULL (``greatest`` and
    ``least`` skip NULLs, hence the guard).
    """
    return F.when(x.isNotNull(), F.least(F.greatest(x, floor), cap))
