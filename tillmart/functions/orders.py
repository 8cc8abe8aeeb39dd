"""Shared business rules, defined as column expressions over typed orders, order items and reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower

from tillmart.functions.arithmetic import zero_if_null
from tillmart.functions.dates import days_between, hours_between, seconds_between

# Lowercase order statuses that count as completed or canceled.
COMPLETED_STATUSES = ("delivered",)
CANCELED_STATUSES = ("canceled", "unavailable")


def _status_in(statuses: tuple[str, ...]) -> Column:
    return coalesce(lower("order_status").isin(*statuses), lit(False))


def is_completed() -> Column:
    """Check whether the order was delivered. Case-insensitive; a null status returns false."""
    return _status_in(COMPLETED_STATUSES)


def is_canceled() -> Column:
    """Check whether the order is canceled or unavailable. Case-insensitive; a null status returns false."""
    return _status_in(CANCELED_STATUSES)


def is_valid() -> Column:
    """Check whether the order counts as a purchase: it has a purchase timestamp and is not canceled."""
    return col("order_purchase_timestamp").isNotNull() & ~is_canceled()


def purchase_date() -> Column:
    """Return the date the order was placed."""
    return col("order_purchase_timestamp").cast("date")


def delivery_days() -> Column:
    """Count calendar days from purchase to customer delivery."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


def approval_hours() -> Column:
    """Count the hour boundaries crossed between purchase and approval."""
    return hours_between("order_purchase_timestamp", "order_approved_at")


def delay_days() -> Column:
    """Count days from estimated to actual delivery; a positive value means the order was late."""
    return days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def seconds_early() -> dict[str, Column]:
    """Return, per timeline check, the seconds an event precedes the one it should follow; above 0 is a violation."""
    purchased_at = col("order_purchase_timestamp")
    delivered_at = col("order_delivered_customer_date")
    return {
        "approved_before_purchase": seconds_between(
            col("order_approved_at"), purchased_at
        ),
        "customer_delivered_before_carrier": seconds_between(
            delivered_at, col("order_delivered_carrier_date")
        ),
        "delivered_before_purchase": seconds_between(delivered_at, purchased_at),
        "estimated_before_purchase": seconds_between(
            col("order_estimated_delivery_date"), purchase_date()
        ),
    }


def line_total() -> Column:
    """Return price plus freight, treating null amounts as zero."""
    return zero_if_null("price") + zero_if_null("freight_value")


def is_rated() -> Column:
    """Check whether the review has a score from 1 to 5."""
    return col("review_score").isin(1, 2, 3, 4, 5)
