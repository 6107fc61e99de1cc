"""K-means for a few standardised features, batching all initialisations and cluster counts into each data pass.

MLlib fits one initialisation at a time and does not accept initial centres, so ten initialisations for
seven cluster counts would take thousands of passes. Here a single aggregation samples the next centre for
every initialisation, and a single aggregation per iteration updates all candidate models.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs

MAX_ITERATIONS = 300
# A fit has converged once the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
# Fraction of the previous update added to the next while their directions agree. This saves many passes.
_MOMENTUM = 0.6


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each row to the nearest of ``centres``.

    Attributes:
        sizes: the row count of each cluster.
        means: the mean of each cluster, or its centre if the cluster is empty.
        inertia: the sum of squared distances from each row to its cluster mean.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @property
    def is_settled(self) -> bool:
        return np.square(self.means - self.centres).sum() <= TOLERANCE


def standardise_features(df: DataFrame, **features: str) -> DataFrame:
    """Add each SQL expression scaled to mean 0 and population standard deviation 1. Constant features become 0."""
    stats_exprs = {
        name: f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
        for name, x in features.items()
    }
    scaled_exprs = {
        name: f"({features[name]} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for name, (mean, stddev, has_variance) in df.agg(*alias_exprs(**stats_exprs))
        .first()
        .asDict()
        .items()
    }
    return df.select("*", *alias_exprs(**scaled_exprs))


def assign_clusters(
    df: DataFrame, features: Sequence[str], centres: np.ndarray, name: str
) -> DataFrame:
    """Add the zero-based index of the nearest centre. Ties go to the lowest index, and NaN centres are ignored."""
    with_centres_df = df.withColumn("_centres", _centres_literal([centres])[0])
    return _with_nearest_centre(with_centres_df, features, len(centres), name).drop(
        "_centres", "_distances"
    )


def fit_best_clusterings(
    df: DataFrame,
    features: Sequence[str],
    key_col: str,
    cluster_counts: Iterable[int],
    n_init: int,
    seed: int,
) -> dict[int, Clustering]:
    """Return the best of ``n_init`` k-means++ runs per cluster count, each iterated on all rows until convergence.

    Random values are derived by hashing the unique ``key_col``, so they do not depend on partitioning.
    Cluster counts are capped at the number of distinct points, so empty input returns no fits.
    """
    cluster_counts = set(cluster_counts)
    if df.rdd.getNumPartitions() == 1:
        # This moves no data, but tells the planner there is a single partition so later passes skip the shuffle.
        df = df.coalesce(1)
    initial_centres = _init_centres(
        df, features, key_col, max(cluster_counts), n_init, seed
    )
    k_values = sorted({min(k, initial_centres.shape[1]) for k in cluster_counts} - {0})
    fits = _run_lloyd(
        df, features, [centres[:k] for k in k_values for centres in initial_centres]
    )
    best_fits = {}
    for fit in sorted(
        fits, key=lambda fit: (not fit.sizes.all(), np.float32(fit.inertia))
    ):
        best_fits.setdefault(len(fit.centres), fit)
    return dict(sorted(best_fits.items()))


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    initial_col: str,
    k: int,
    max_iterations: int,
) -> DataFrame:
    """Deterministically refine the assignments in ``initial_col`` until convergence or ``max_iterations``.

    Adds the final ``cluster`` and each row's ``distance`` to its cluster mean. Empty clusters stay empty.
    """
    assigned_df = df.withColumn("cluster", F.col(initial_col))
    means = _cluster_means(assigned_df, features, k)
    for _ in range(max_iterations):
        # Round away floating-point error from summation order so that clusters of identical points tie exactly.
        centres = means.round(12)
        assigned_df = assign_clusters(df, features, centres, "cluster")
        means = _cluster_means(assigned_df, features, k)
        if np.array_equal(means.round(12), centres, equal_nan=True):
            break
    with_centres_df = assigned_df.withColumn("_centres", _centres_literal([means])[0])
    return with_centres_df.selectExpr(
        "* EXCEPT (_centres)",
        f"sqrt({_squared_distance(features, 'cluster')}) AS distance",
    )


def _init_centres(
    df: DataFrame, features: Sequence[str], key_col: str, k: int, n_init: int, seed: int
) -> np.ndarray:
    """Sample up to ``k`` distinct centres per initialisation using k-means++.

    Each row is weighted by its squared distance to the nearest centre chosen so far. Taking the row
    with the smallest exponential variate divided by its weight samples in proportion to that weight.
    """
    centres = np.empty((n_init, 0, len(features)))
    for num_chosen in range(k):
        exploded_df = df.select(
            key_col,
            *features,
            F.posexplode(_centres_literal(centres)).alias("start", "_centres"),
        )
        if num_chosen:
            exploded_df = _with_nearest_centre(
                exploded_df, features, k, "cluster"
            ).withColumn("weight", F.array_min("_distances"))
        else:
            exploded_df = exploded_df.withColumn("weight", F.lit(1.0))
        uniform_sql = f"(shiftrightunsigned(xxhash64({key_col}, start, size(_centres), {seed}), 11) + 1) / {2.0**53}D"
        sample_expr = F.expr(
            f"min_by(array({', '.join(features)}), -ln({uniform_sql}) / weight)"
        )
        samples = sorted(
            exploded_df.filter("weight > 0").groupBy("start").agg(sample_expr).collect()
        )
        if len(samples) < n_init:
            break
        centres = np.concatenate([centres, [[point] for _, point in samples]], axis=1)
    return centres


def _run_lloyd(
    df: DataFrame, features: Sequence[str], candidates: list[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd's algorithm with momentum, updating all unconverged candidates in each pass."""
    fits = _evaluate(df, features, candidates)
    updates = [np.zeros_like(centres) for centres in candidates]
    for _ in range(MAX_ITERATIONS):
        unconverged = [i for i, fit in enumerate(fits) if not fit.is_settled]
        if not unconverged:
            break
        for i in unconverged:
            step = fits[i].means - fits[i].centres
            updates[i] = step + _MOMENTUM * updates[i] * (np.vdot(step, updates[i]) > 0)
        updated_fits = _evaluate(
            df, features, [fits[i].centres + updates[i] for i in unconverged]
        )
        for i, fit in zip(unconverged, updated_fits):
            fits[i] = fit
    return fits


def _evaluate(
    df: DataFrame, features: Sequence[str], candidates: list[np.ndarray]
) -> list[Clustering]:
    """Evaluate all candidates in a single pass, collecting one row per candidate and cluster."""
    if not candidates:
        return []
    exploded_df = df.select(
        *features,
        F.posexplode(_centres_literal(candidates)).alias("candidate", "_centres"),
    )
    grouped = _with_nearest_centre(
        exploded_df, features, max(map(len, candidates)), "cluster"
    ).groupBy("candidate", "cluster")
    agg_exprs = alias_exprs(
        size="count(*)",
        cost="sum(array_min(_distances))",
        **{name: f"avg({name})" for name in features},
    )
    sizes = [np.zeros(len(centres), dtype=np.int64) for centres in candidates]
    means = [centres.copy() for centres in candidates]
    inertias = [0.0] * len(candidates)
    for candidate, cluster, size, cost, *mean in sorted(
        grouped.agg(*agg_exprs).collect()
    ):
        sizes[candidate][cluster], means[candidate][cluster] = size, mean
        inertias[candidate] += max(
            0.0,
            cost - size * float(np.square(candidates[candidate][cluster] - mean).sum()),
        )
    return [Clustering(*fields) for fields in zip(candidates, sizes, means, inertias)]


def _cluster_means(df: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    means = np.full((k, len(features)), np.nan)
    for cluster, *mean in df.groupBy("cluster").avg(*features).collect():
        means[cluster] = mean
    return means


def _centres_literal(candidates: Sequence[np.ndarray]) -> Column:
    """Encode centres as one array literal. Spark does not inline it, so the generated code is compiled only once."""
    values = [
        [None if np.isnan(centre).any() else centre.tolist() for centre in centres]
        for centres in candidates
    ]
    return F.expr(f"from_json('{json.dumps(values)}', 'array<array<array<double>>>')")


def _squared_distance(features: Sequence[str], cluster: int | str) -> str:
    return " + ".join(
        f"pow({name} - get(_centres, {cluster})[{axis}], 2)"
        for axis, name in enumerate(features)
    )


def _with_nearest_centre(
    df: DataFrame, features: Sequence[str], k: int, name: str
) -> DataFrame:
    distances_sql = ", ".join(
        _squared_distance(features, cluster) for cluster in range(k)
    )
    distances_df = df.selectExpr("*", f"array({distances_sql}) AS _distances")
    return distances_df.selectExpr(
        "*",
        f"CAST(array_position(_distances, array_min(_distances)) - 1 AS INT) AS {name}",
    )
