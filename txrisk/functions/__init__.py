"""Column expressions shared by the operators (all JVM-side built-ins)."""

from txrisk.functions.parsing import (
    event_time, pin_count, normalized_country, iso_date, is_finite,
)
from txrisk.functions.money import exact_money, money_total
from txrisk.functions.draws import uniform_draw

__all__ = [
    "event_time", "pin_count", "normalized_country", "iso_date", "is_finite",
    "exact_money", "money_total", "uniform_draw",
]
