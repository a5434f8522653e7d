"""Input data quality audits. The warehouse enforces no constraints; left joins hide bad keys."""

from cubewright.quality.facts import (
    facts_column_profile,
    facts_quarantine,
    item_change_feed,
    milestone_order_audit,
)
from cubewright.quality.links import (
    join_fanout_audit,
    lookup_orphan_audit,
    terms_coverage_audit,
)

__all__ = [
    "facts_column_profile",
    "facts_quarantine",
    "item_change_feed",
    "join_fanout_audit",
    "lookup_orphan_audit",
    "milestone_order_audit",
    "terms_coverage_audit",
]
