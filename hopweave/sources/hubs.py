"""Cache the hubs (hot keys) of a data folder's links in ``hubs.json`` to avoid recomputing them.

The list only affects partitioning. A stale list can cause skew but never changes results.
"""

from hopweave.operators.graph import HOT_KEY_COLUMNS, Graph
from hopweave.operators.skew import HotKeys
from hopweave.session import get_shuffle_partitions
from hopweave.storage import Location


def write_hubs(folder: Location, graph: Graph) -> None:
    """Write the graph's hubs and the shuffle partition count they were computed for."""
    hubs = {
        name: list(graph.hubs(name).hashes_by_slices.items())
        for name in HOT_KEY_COLUMNS
    }
    (folder / "hubs.json").write_json(
        {"partitions": get_shuffle_partitions(folder.spark), **hubs}
    )


def read_hubs(folder: Location) -> dict[str, HotKeys]:
    """Read the cached hubs; empty if missing or computed for fewer partitions than now in use."""
    cached = (folder / "hubs.json").read_json()
    if cached is None or cached["partitions"] < get_shuffle_partitions(folder.spark):
        return {}
    return {
        name: HotKeys(columns, dict(cached[name]))
        for name, columns in HOT_KEY_COLUMNS.items()
    }
