"""Value tiers: customers clustered by recency, frequency and spend.

The functions take the output of ``rfm.paying_customers`` and scan it several times.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from tillstar.analyses.rfm import profile_customer_groups
from tillstar.functions import alias_exprs
from tillstar.functions.exact import safe_divide
from tillstar.functions.text import name_at
from tillstar.operators import kmeans
from tillstar.operators.ordering import quantile_groups
from tillstar.operators.reshape import literal_rows
from tillstar.sources.scratch import checkpoint_dataframe

# Tier names in ascending order of mean spend.
TIER_NAMES = ("Низкая ценность", "Развивающиеся", "Стабильные", "VIP")
NUM_RESTARTS = 10
SEED = 42
REFINEMENT_ITERATIONS = 20

# Log-transform to compress the long tails, and negate recency so that higher is better for every feature.
_FEATURES = {
    "_recency": "-log1p(recency_days)",
    "_frequency": "log1p(frequency)",
    "_spend": "log1p(monetary)",
}
_FEATURE_COLUMNS = tuple(_FEATURES)


def with_tiers(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add each customer's ``tier``, numbered from 0 by ascending mean spend, and its ``cluster_name``."""
    points = kmeans.standardise_features(customers, **_FEATURES)
    models = kmeans.fit_best_clusterings(
        points, _FEATURE_COLUMNS, "customer_key", [len(TIER_NAMES)], NUM_RESTARTS, seed
    )
    if not models:
        return customers.selectExpr("*", "0 AS tier", "'' AS cluster_name")
    (model,) = models.values()
    clustered = kmeans.assign_clusters(
        points, _FEATURE_COLUMNS, model.centres, "_cluster"
    )
    spend = (
        clustered.groupBy("_cluster")
        .agg(*alias_exprs(total="sum(monetary)", size="count(*)"))
        .collect()
    )
    ranking = [
        cluster
        for _, cluster in sorted(
            (Fraction(total) / size, cluster) for cluster, total, size in spend
        )
    ]
    tier = f"CAST(array_position(array({', '.join(map(str, ranking))}), _cluster) - 1 AS INT)"
    return clustered.select(
        *customers.columns,
        *alias_exprs(tier=tier, cluster_name=name_at(f"{tier} + 1", TIER_NAMES)),
    )


def tier_profile(customers: DataFrame) -> DataFrame:
    """Return the size and average RFM metrics of each tier."""
    return profile_customer_groups(customers, "tier", "cluster_name")


def segment_tier_crosstab(customers: DataFrame) -> DataFrame:
    """Cross-tabulate customers by their assigned segment and tier, including zero-count combinations."""
    counts = ", ".join(
        f"'{name}', count_if(cluster_name = '{name}')" for name in TIER_NAMES
    )
    segments = customers.groupBy("segment").agg(
        *alias_exprs(segment_customers="count(*)", tiers=f"map({counts})")
    )
    cells = segments.selectExpr("*", "explode(tiers) AS (cluster_name, customers)")
    shares = alias_exprs(
        share_of_segment=safe_divide("customers", "segment_customers"),
        share_of_cluster=safe_divide(
            "customers", "sum(customers) OVER (PARTITION BY cluster_name)"
        ),
    )
    crosstab = cells.select(
        "segment", "cluster_name", "segment_customers", "customers", *shares
    )
    return crosstab.filter("share_of_cluster IS NOT NULL")


def cluster_count_sweep(
    customers: DataFrame, k_values: Iterable[int], seed: int = SEED
) -> DataFrame:
    """Return inertia and cluster sizes for each k, skipping any k above the number of distinct customers."""
    k_values = set(k_values)
    points = kmeans.standardise_features(customers, **_FEATURES)
    models = kmeans.fit_best_clusterings(
        points, _FEATURE_COLUMNS, "customer_key", k_values, NUM_RESTARTS, seed
    )
    rows = [
        (
            k,
            int(model.sizes.sum()),
            model.inertia,
            int(model.sizes.min()),
            int(model.sizes.max()),
        )
        for k, model in models.items()
        if k in k_values
    ]
    schema = dict(
        k="int",
        customers="bigint",
        inertia="double",
        smallest_cluster="bigint",
        largest_cluster="bigint",
    )
    return literal_rows(customers.sparkSession, rows, schema)


def refined_spend_quartiles(customers: DataFrame) -> DataFrame:
    """Cluster customers with k-means initialised from the spend quartiles, so no random seed is needed."""
    (quartile,) = quantile_groups(
        customers, ["monetary"], "customer_key", _quartile_boundaries
    )
    scaled = kmeans.standardise_features(customers, **_FEATURES)
    points = checkpoint_dataframe(
        scaled.selectExpr(
            "customer_key", f"{quartile} - 1 AS start_cluster", *_FEATURE_COLUMNS
        )
    )
    return kmeans.refine_clusters(
        points, _FEATURE_COLUMNS, "start_cluster", 4, REFINEMENT_ITERATIONS
    ).drop(*_FEATURE_COLUMNS)


def _quartile_boundaries(size: int) -> list[int]:
    return [(quartile * size + 3) // 4 for quartile in range(1, 4)]
