"""Structured Streaming jobs that incrementally update tables as fact rows arrive.

Rows may be months late, out of order or duplicated, so no job uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""

from cubewright.streaming.activity import UpdateActivity
from cubewright.streaming.attribution import StoreAttribution
from cubewright.streaming.cube import CubeStream
from cubewright.streaming.history import StatusHistory
from cubewright.streaming.job import StreamJob, read_feed
from cubewright.streaming.latest import ItemUpsert, NetSales, OverdueAlerts

__all__ = [
    "CubeStream",
    "ItemUpsert",
    "NetSales",
    "OverdueAlerts",
    "StatusHistory",
    "StoreAttribution",
    "StreamJob",
    "UpdateActivity",
    "read_feed",
]
