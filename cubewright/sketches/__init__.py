"""Approximate aggregations whose memory use and shuffle volume do not grow with the row count."""

from cubewright.sketches.activity import approx_active_orders
from cubewright.sketches.heavy_skus import approx_heavy_skus
from cubewright.sketches.quantiles import approx_delivery_quantiles

__all__ = ["approx_active_orders", "approx_delivery_quantiles", "approx_heavy_skus"]
