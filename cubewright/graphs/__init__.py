"""Graph reports for item bundle hierarchies and market basket analysis."""

from cubewright.graphs.baskets import product_affinity_groups, products_bought_together
from cubewright.graphs.bundles import bundle_rollup, item_root_resolution

__all__ = [
    "bundle_rollup",
    "item_root_resolution",
    "product_affinity_groups",
    "products_bought_together",
]
