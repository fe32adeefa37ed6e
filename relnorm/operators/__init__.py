"""DataFrame operators shared by the shop plans."""

from relnorm.operators.as_of import join_as_of
from relnorm.operators.changes import change_points
from relnorm.operators.dimensions import (
    extract_dimension,
    extract_dimensions,
    keep_known,
    resolve_key,
)
from relnorm.operators.keys import assign_dense_keys, assign_dense_keys_apart
from relnorm.operators.latest import distinct_lines, latest_per_key
from relnorm.operators.sizing import broadcast_if_small
from relnorm.operators.skew import frequent_values, join_spread

__all__ = [
    "assign_dense_keys", "assign_dense_keys_apart", "broadcast_if_small", "change_points", "distinct_lines", "extract_dimension", "extract_dimensions", "frequent_values", "join_as_of", "join_spread",
    "keep_known", "latest_per_key", "resolve_key",
]
