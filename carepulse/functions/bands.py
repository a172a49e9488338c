"""Banding rules: the first matching branch wins and NULL falls to the last one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.functions.measures import col

# Visit-cost bands: upper bounds (exclusive) and labels, then the open top band.
COST_BANDS = ((250, "A. Under 250"), (500, "B. 250-499"), (750, "C. 500-749"), (1000, "D. 750-999"))
COST_TOP = "E. 1000+"

# Patient age bands: upper bounds (exclusive) and labels, then the open top band.
AGE_BANDS = ((30, "18-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"))
AGE_TOP = "60+"

# Patient value tiers by lifetime spend: lower bounds (inclusive), highest first.
VALUE_TIERS = ((1500, "High value"), (750, "Mid value"))
VALUE_BOTTOM = "Low value"

# Provider quality tiers by unrounded mean satisfaction: lower bounds, highest first.
QUALITY_TIERS = ((4.5, "High satisfaction"), (3.0, "Mid satisfaction"))
QUALITY_BOTTOM = "Low satisfaction"


def below(value: str | Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value."""
    v = col(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def at_least(value: str | Column, tiers: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first tier whose inclusive lower bound the value reaches."""
    v = col(value)
    expr = None
    for bound, label in tiers:
        expr = F.when(v >= bound, label) if expr is None else expr.when(v >= bound, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def cost_band(cost: str | Column) -> Column:
    return below(cost, COST_BANDS, COST_TOP)


def age_group(age: str | Column) -> Column:
    return below(age, AGE_BANDS, AGE_TOP)


def value_segment(spend: str | Column) -> Column:
    return at_least(spend, VALUE_TIERS, VALUE_BOTTOM)


def quality_tier(mean_score: str | Column) -> Column:
    return at_least(mean_score, QUALITY_TIERS, QUALITY_BOTTOM)
