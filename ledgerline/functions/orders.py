"""Predicates and measures over the order table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY_SUM

# Status code of a completed order; any other code, or NULL, is not completed.
COMPLETED_STATUS = 1


def is_completed(status: Column | None = None) -> Column:
    """True for completed orders; a NULL status is not completed."""
    status = F.col("status") if status is None else status
    return F.coalesce(status == COMPLETED_STATUS, F.lit(False))


def completed_amount() -> Column:
    """payment_amount of completed orders, NULL for the rest."""
    return F.when(is_completed(), F.col("payment_amount"))


def completed_count() -> Column:
    return F.count(F.when(is_completed(), F.lit(1)))


def amount_sum(amount: Column) -> Column:
    """Exact sum of money values, NULL when none are present."""
    return F.sum(amount).cast(MONEY_SUM)


def amount_mean(amount: Column) -> Column:
    """Mean of the non-NULL amounts as DOUBLE; NULL amounts leave the divisor.

    The sum is exact and only the final division is in floating point.
    """
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))
