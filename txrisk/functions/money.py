"""Exact money arithmetic.

Amounts arrive as doubles with two decimals. Sums are taken over DECIMAL
values so that totals do not depend on the order in which partitions add up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(22,2)"


def exact_money(amount: str | Column) -> Column:
    """The amount as DECIMAL(20,2); NULL, NaN and infinities give NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.try_cast(MONEY_TYPE)


def money_total(amount: str | Column) -> Column:
    """Aggregate: exact sum as DECIMAL(22,2), NULL/NaN left out, 0.00 if none."""
    return F.coalesce(F.sum(exact_money(amount)).cast(TOTAL_TYPE),
                      F.lit(0).cast(TOTAL_TYPE))


def money_parts(amount: str | Column) -> tuple[Column, Column]:
    """The exact amount as two BIGINT columns, hundreds of millions and the cents left over,
    whose sums stay within 64 bits; 0 and 0 for NULL, NaN and infinities."""
    money = F.coalesce(exact_money(amount), F.lit(0).cast(MONEY_TYPE))
    millions = F.lit(100_000_000).cast(MONEY_TYPE)
    rest = money % millions
    return ((money - rest) / millions).cast("long"), (rest * 100).cast("long")


def money_of_parts(hundred_millions: str, cents: str) -> Column:
    """The total, as DECIMAL(22,2), of summed ``money_parts``."""
    return (F.col(hundred_millions).cast("decimal(19,0)") * 100_000_000
            + F.col(cents).cast("decimal(19,0)") / 100).cast(TOTAL_TYPE)
