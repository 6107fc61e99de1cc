"""SQL aggregates for approximate distinct counts using theta sketches.

A sketch retains the 2**14 smallest hashes, using at most 128 KB. Counts are exact up to that cardinality
and have a standard error of 0.8% above it. A sketch depends only on the set of input values, so
duplicates, row order and partitioning never affect the estimate.
"""

_LOG_SIZE = 14

# Add this grouping key when building sketches from lines, then merge in a second stage. Otherwise a single
# task would receive a large group's partial sketches from every input task.
MERGE_GROUP = "spark_partition_id() div 1000"


def build_sketch(value: str, condition: str = "true") -> str:
    """Build a sketch of non-null values matching ``condition``. Values are pre-hashed so empty strings count too."""
    return f"theta_sketch_agg(IF({value} IS NOT NULL AND {condition}, xxhash64({value}), NULL), {_LOG_SIZE})"


def merge_sketches(sketch: str) -> str:
    """Union all sketches in a group into a single sketch."""
    return f"theta_union_agg({sketch}, {_LOG_SIZE})"


def estimate_distinct(sketch: str) -> str:
    """Estimate the distinct count across all sketches in a group."""
    return f"theta_sketch_estimate({merge_sketches(sketch)})"
