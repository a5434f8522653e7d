"""Business rules that classify an order item, as expressions over the fact columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubewright.functions.business_days import DEFAULT_WEEKEND
from cubewright.milestones import CLOSING, DELIVERED, REJECTED

# Statuses grouped by their effect on sales. Values are upper-cased for comparison but not trimmed.
SOLD_STATUSES = ("DELIVERED", "COMPLETE")
RETURNED_STATUSES = ("RETURNED", "CLOSED")
REJECTED_STATUS = "REJECTED"

# Labels for the `mobile_order` flag values 1 and 0.
APP, WEBSITE = "App", "Website"

# The only amount columns whose nulls default to 0 in the cube.
DEFAULTED_AMOUNTS = ("price", "shipping_fees", "original_shipping_fees")


@dataclass(frozen=True)
class MarketPolicy:
    """Market-specific configuration for the business rules."""

    weekend: tuple[int, ...] = DEFAULT_WEEKEND
    # Seller keys of the marketplace's private labels.
    private_label_sellers: tuple[int, ...] = (2622, 2623, 2624, 2625, 2626)
    # The `shipping_by` value of items that the marketplace ships itself.
    own_shipper: str = "Platform"
    # Business days of the customer SLA that are reserved for delivery.
    delivery_days: int = 3


def upper_status() -> Column:
    return F.upper("status")


def is_sold() -> Column:
    return upper_status().isin(*SOLD_STATUSES)


def is_returned() -> Column:
    return upper_status().isin(*RETURNED_STATUSES)


def is_rejected() -> Column:
    return upper_status() == REJECTED_STATUS


def closing_date() -> Column:
    """Return the earliest closing milestone date, or null if the item is still open."""
    return F.least(*CLOSING)


def net_sale_flag() -> Column:
    """Return 1 if the item was delivered and not returned, otherwise 0."""
    return F.when(is_sold(), 1).otherwise(0)


def operating_date() -> Column:
    """Return the item's booking date. Returned items keep their delivery date."""
    was_delivered = is_sold() | is_returned()
    return F.when(was_delivered, F.col(DELIVERED)).when(is_rejected(), F.col(REJECTED))


def has_known_platform() -> Column:
    return F.col("mobile_order").isin(0, 1)


def order_platform() -> Column:
    """Return App or Website, defaulting to Website for an unknown or null flag."""
    return F.when(F.col("mobile_order") == 1, APP).otherwise(WEBSITE)


def order_channel() -> Column:
    """Return the platform, suffixed with the store name for in-store orders.

    Requires `in_store` and `store_name` from the store lookup. Unlike `order_platform`, it returns
    null for an unknown flag. It also returns null for an in-store order with a null store name.
    """
    known_platform = F.when(has_known_platform(), order_platform())
    store_suffix = F.when(
        F.col("in_store"), F.concat(F.lit("_"), "store_name")
    ).otherwise("")
    return F.concat(known_platform, store_suffix)


def seller_sla(policy: MarketPolicy) -> Column:
    """Return the seller's preparation SLA in days. A short customer SLA can make it negative."""
    customer_sla = F.col("sla_max_days")
    return customer_sla - F.when(customer_sla > 0, policy.delivery_days).otherwise(0)


def shipping_module(policy: MarketPolicy) -> Column:
    """Return the shipping model: PL for private labels, otherwise the shipper's code."""
    shipper_codes = {policy.own_shipper: "MDS", "Seller": "FDS", "OCF": "OCF"}
    module = F.when(F.col("seller_key").isin(list(policy.private_label_sellers)), "PL")
    for shipper, code in shipper_codes.items():
        module = module.when(F.col("shipping_by") == shipper, code)
    return module.alias("shipping_by_module")
