"""Retail price decisions on Spark.

From sale lines, a product catalog and competitor price quotes, ``pricelens``
builds per-product demand and revenue marts, checks their quality, recommends
guarded prices from category demand and competitor benchmarks, serves filtered
views, and projects cash flows and internal rates of return per product under
revenue scenarios. Every step is a lazy DataFrame transformation on built-in
Spark operators; only the jobs in :mod:`pricelens.plans.jobs` touch storage.
"""

from pricelens.policy import CashflowPolicy, PricingPolicy
from pricelens.sources.tables import PricingTables, read_tables

__all__ = ["CashflowPolicy", "PricingPolicy", "PricingTables", "read_tables"]
