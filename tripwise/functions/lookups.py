"""Fixed lookup rules of content scoring, pricing and the place feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.functions.prefs import norm

# Climate words that get a 0/1 flag column.
CLIMATE_FLAGS = ["tropical", "temperate", "cold", "desert", "mediterranean", "continental"]

# Countries of each continent flag, compared as stored.
CONTINENTS = {
    "north_america": ["USA", "Canada", "Mexico"],
    "europe": ["France", "Italy", "Spain", "Germany", "UK", "Greece"],
    "asia": ["Japan", "China", "Thailand", "Vietnam", "Indonesia", "India"],
    "oceania": ["Australia", "New Zealand"],
    "south_america": ["Brazil", "Argentina", "Peru", "Chile"],
    "africa": ["South Africa", "Egypt", "Morocco", "Kenya"],
}

# Climate group of a lower-cased climate; anything else is "varied".
CLIMATE_GROUPS = {"desert": "hot", "mediterranean": "temperate", "continental": "cold",
                  "tropical": "tropical", "temperate": "temperate", "cold": "cold"}

# Cost level by country, compared as stored; other countries are "low".
HIGH_COST = ["USA", "Canada", "Japan", "Australia", "UK", "France", "Germany"]
MEDIUM_COST = ["Spain", "Italy", "Greece", "Brazil", "China", "South Africa"]

# Climates that suit each travel style (lower case).
STYLE_CLIMATES = {"temperate": ["temperate"], "tropical": ["tropical"],
                  "adventure": ["cold", "continental"], "cultural": ["temperate", "mediterranean"]}

# Cost level a budget category looks for (lower case); other non-empty text looks for medium.
BUDGET_LEVEL = {"luxury": "high", "moderate": "medium", "budget": "low"}

# Trip cost: base by budget level and factor by cost level.
TRIP_BASE = {"luxury": 3000.0, "moderate": 1500.0, "budget": 800.0, "other": 1000.0}
COST_FACTOR = {"high": 1.5, "medium": 1.2, "low": 1.0}


def climate_flag_columns(climate: Column) -> list[Column]:
    c = norm(climate)
    return [F.coalesce((c == F.lit(w)).cast("int"), F.lit(0)).alias(f"is_{w}") for w in CLIMATE_FLAGS]


def continent_flag_columns(country: Column) -> list[Column]:
    return [F.coalesce(country.isin(*names).cast("int"), F.lit(0)).alias(name)
            for name, names in CONTINENTS.items()]


FLAG_NAMES = [f"is_{w}" for w in CLIMATE_FLAGS] + list(CONTINENTS)


def climate_group(climate: Column) -> Column:
    c = norm(climate)
    expr = F.when(F.lit(False), None)
    for k, v in CLIMATE_GROUPS.items():
        expr = expr.when(c == k, v)
    return expr.otherwise("varied")


def cost_level(country: Column) -> Column:
    return (F.when(country.isin(*HIGH_COST), "high")
            .when(country.isin(*MEDIUM_COST), "medium").otherwise("low"))


def style_match(style_norm: Column, climate_norm: Column) -> Column:
    """1 when the destination climate suits the travel style."""
    expr = F.lit(False)
    for style, climates in STYLE_CLIMATES.items():
        expr = expr | ((style_norm == style) & climate_norm.isin(*climates))
    return F.coalesce(expr, F.lit(False)).cast("int")


def budget_level(budget_norm: Column) -> Column:
    """Cost level sought by a budget; NULL or empty budgets seek nothing."""
    expr = F.when(budget_norm.isNull() | (budget_norm == ""), None)
    for k, v in BUDGET_LEVEL.items():
        expr = expr.when(budget_norm == k, v)
    return expr.otherwise("medium")


def trip_cost(budget_level_name: Column, level: Column) -> Column:
    base = F.when(F.lit(False), None)
    for k, v in TRIP_BASE.items():
        base = base.when(budget_level_name == k, v)
    factor = F.when(F.lit(False), None)
    for k, v in COST_FACTOR.items():
        factor = factor.when(level == k, v)
    return (base * factor).cast("double")


def dollar_signs(price_category: Column) -> Column:
    return F.coalesce(F.length(F.regexp_replace(price_category, r"[^$]", "")), F.lit(0)).cast("int")


def clamp(c: Column, lo: float, hi: float, default: float) -> Column:
    """``min(hi, max(lo, c))`` with NULL counting as ``default``."""
    v = F.coalesce(c, F.lit(default))
    return F.least(F.lit(hi), F.greatest(F.lit(lo), v)).cast("double")


def valid_point(lat: Column, lon: Column) -> Column:
    """Coordinates that can be drawn: not NULL or NaN, within +-90 and +-180."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def score_band(score: Column) -> Column:
    """Display colour of a match score."""
    return (F.when(score >= 0.8, "green").when(score >= 0.6, "lightgreen")
            .when(score >= 0.4, "orange").otherwise("red"))


def percent_text(score: Column) -> Column:
    return F.format_string("%.1f%%", score * 100)
