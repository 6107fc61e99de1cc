"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash (``draw``). A source meets its target with a number of full passes
over its documents, plus the documents whose hash is below a threshold. The threshold comes from a histogram of sizes
by hash prefix, refined only in the bucket where the target is reached, so documents are never sorted. Thresholds
increase with the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import sanitized_text, split_words
from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import SortedRows
from tillstar.sources.scratch import materialize_to_parquet

_BUCKET_BITS = 12
_LEVELS = 3


def compute_document_sizes(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` and ``draw`` so that the texts are scanned only once.

    ``size`` defaults to the word count. Null texts and null or negative sizes count as 0.
    """
    size = (
        F.size(split_words(sanitized_text()))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    return materialize_to_parquet(
        docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            sampling_hash(seed).alias("draw"),
        )
    )


def sampling_hash(seed: int = 0) -> Column:
    """Return a document's sampling hash. Rows with the same id and text share a hash and are sampled together."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _BUCKET_BITS * _LEVELS
    )


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into a ``source_size`` per ``source``. Null is treated as its own source."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    numbered = SortedRows(sources, [F.asc_nulls_last("source")]).numbered(
        "place", start=0
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("place")


def source_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` size for each ``budget``, given as a multiple of the total size of all sources.

    ``sources`` has ``source``, ``source_size`` and ``weight``. Each budget is allocated by weight. Targets are capped
    at ``max_passes`` times the source size, and the excess is redistributed while any source is below its cap.
    A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_passes * F.col("source_size")
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0

    def solve_scale(budget_size: float) -> float:
        scale = 0.0
        while True:
            is_capped = cap <= scale * weight
            capped_size, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
            ).first()
            next_scale = (
                (budget_size - (capped_size or 0)) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale:
                return scale
            scale = next_scale

    targets = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.least(cap, solve_scale(budget * total_size) * weight).alias("target"),
        )
        for budget in dict.fromkeys(map(float, budgets))
    ]
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def build_mix_plan(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``targets`` with the number of full ``passes`` and the hash ``threshold`` that best approximate each.

    The error per source is at most half the total size of the documents sharing one hash, normally a single document.
    """
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns({"group": _source_join_key(), "passes": passes})
    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    boundaries = targets.select(
        "group",
        "budget",
        F.lit(0).cast("long").alias("bucket"),
        remainder.alias("missing"),
    )
    rows = doc_sizes.select(_source_join_key().alias("group"), "size", "draw")
    for level in reversed(range(_LEVELS)):
        rows = rows.withColumn("bucket", F.shiftright("draw", _BUCKET_BITS * level))
        boundaries = materialize_to_parquet(_refine_boundaries(boundaries, rows))
        if level:
            rows = materialize_to_parquet(
                lookup(
                    rows,
                    boundaries.select("group", "bucket"),
                    ["group", "bucket"],
                    "semi",
                )
            )
    threshold = F.col("bucket") + (2 * F.col("missing") > F.col("size")).cast("long")
    thresholds = boundaries.select("group", "budget", threshold.alias("threshold"))
    return materialize_to_parquet(
        targets.join(thresholds, ["group", "budget"], "left")
        .fillna({"threshold": 0})
        .drop("group")
    )


def with_copies(docs: DataFrame, plan: DataFrame, hash_col: Column) -> DataFrame:
    """Return each row once per budget in the plan, adding ``budget``, ``source_size``, ``target`` and ``copies``.

    ``hash_col`` is the ``draw`` column from ``compute_document_sizes``, or ``sampling_hash(seed)`` for raw documents.
    Existing columns with the added names are overwritten, and rows whose source is not in the plan are dropped.
    """
    added_columns = ("budget", "source_size", "target", "copies")
    input_row = F.col("row").dropFields(*added_columns).alias("row")
    return (
        _join_plan(docs, plan, hash_col)
        .select(input_row, *added_columns)
        .select("row.*", *added_columns)
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Apply a single-budget plan, returning one row per sampled copy of each document, numbered from 1 in ``copy``."""
    sampled = _join_plan(docs, plan, sampling_hash(seed)).filter("copies > 0")
    copy_number = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    return sampled.select(
        F.col("row").dropFields("copy").alias("row"), copy_number
    ).select("row.*", "copy")


def _join_plan(docs: DataFrame, plan: DataFrame, hash_col: Column) -> DataFrame:
    """Join the plan and compute ``copies``. Input columns are nested in a ``row`` struct to avoid name collisions."""
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_join_key().alias("group"),
        hash_col.alias("draw"),
    )
    joined = lookup(
        rows,
        plan.withColumn("group", _source_join_key()),
        "group",
        "inner",
        salt_by="draw",
    )
    return joined.withColumn(
        "copies", F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
    )


def _refine_boundaries(boundaries: DataFrame, rows: DataFrame) -> DataFrame:
    """Narrow each boundary bucket to the child bucket where the cumulative size first exceeds ``missing``."""
    histogram = rows.groupBy("group", "bucket").agg(F.sum("size").alias("size"))
    child_buckets = histogram.withColumn(
        "parent", F.shiftright("bucket", _BUCKET_BITS)
    ).join(
        boundaries.select(
            "group", "budget", F.col("bucket").alias("parent"), "missing"
        ),
        ["group", "parent"],
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("group", "parent", "budget").orderBy("bucket")
    ) - F.col("size")
    remaining = child_buckets.withColumn("missing", F.col("missing") - preceding_size)
    return remaining.filter("missing >= 0 AND missing < size").drop("parent")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source")
