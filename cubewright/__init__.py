"""Marketplace sales and fulfilment analytics on Spark. See the README for an overview."""

from cubewright.functions.business_days import BusinessCalendar
from cubewright.functions.rules import MarketPolicy
from cubewright.session import build_session
from cubewright.sources.warehouse import Warehouse
from cubewright.windows import RunWindow

__all__ = [
    "BusinessCalendar",
    "MarketPolicy",
    "RunWindow",
    "Warehouse",
    "build_session",
]
