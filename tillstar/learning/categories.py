"""Predict product categories with a naive Bayes classifier over the words in their descriptions.

The model consists only of counts, so subtracting a product's own label gives the exact leave-one-out model.
A single fit therefore both predicts categories and validates every manually assigned one without label leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.operators.lookup import lookup
from tillstar.rules import OTHER_CATEGORY

# Pseudo-count, in products, that smooths each word's category distribution towards the class priors.
SMOOTHING = 5.0
_WORD = r"[\p{L}\p{N}]+"


def predict_categories(products: DataFrame) -> DataFrame:
    """Return every non-service product with its ``predicted_category`` and the model's ``confidence``.

    Categories become columns, as they are a short, manually maintained list. Word and product counts are unbounded.
    """
    goods = products.filter("is_service = 0").selectExpr(
        "product_key",
        "description",
        "category",
        f"IF(category = '{OTHER_CATEGORY}', 0, 1) AS is_labelled",
    )
    class_counts = dict(
        sorted(goods.filter("is_labelled = 1").groupBy("category").count().collect())
    )
    if not class_counts:
        return goods.selectExpr(
            "*", "CAST(NULL AS STRING) AS predicted_category", "0D AS confidence"
        )
    categories = F.lit(list(class_counts))
    labelled = goods.withColumn(
        "label", F.array_position(categories, F.col("category")) - 1
    )
    train_size = f"({sum(class_counts.values())} - is_labelled)"
    priors = [
        f"coalesce(try_divide({count} - {_own_label_contribution(n)}, {train_size}), 1)"
        for n, count in enumerate(class_counts.values())
    ]
    scores = ", ".join(
        f"round(ln({prior}) + coalesce(lift_{n}, 0), 9)"
        for n, prior in enumerate(priors)
    )
    with_lifts = labelled.join(
        _compute_log_lifts(labelled, priors), "product_key", "left"
    )
    prediction_cols = alias_exprs(
        predicted_category=F.element_at(
            categories, F.expr("CAST(array_position(scores, array_max(scores)) AS INT)")
        ),
        confidence="1 / aggregate(array_compact(scores), 0D, (odds, score) -> odds + exp(score - array_max(scores)))",
    )
    return with_lifts.selectExpr("*", f"array({scores}) AS scores").select(
        *goods.columns, *prediction_cols
    )


def _own_label_contribution(n: int) -> str:
    """Return a SQL expression for the contribution of a product's own label to a count for category ``n``."""
    return f"IF(label = {n}, 1, 0)"


def _compute_log_lifts(labelled: DataFrame, priors: list[str]) -> DataFrame:
    """Compute ``lift_n`` per product and category ``n``: the sum of ``ln(P(n | word) / P(n))`` over its words."""
    tokens = F.array_distinct(
        F.regexp_extract_all(F.upper(F.lower("description")), F.lit(_WORD), 0)
    )
    words = labelled.select(
        "product_key", "is_labelled", "label", F.explode(tokens).alias("word")
    )
    word_counts = (
        words.filter("is_labelled = 1")
        .groupBy("word")
        .agg(
            *alias_exprs(
                uses="count(*)",
                **{f"uses_{n}": f"count_if(label = {n})" for n in range(len(priors))},
            )
        )
    )

    def build_lift_expr(n: int, prior: str) -> str:
        posterior = f"(uses_{n} - {_own_label_contribution(n)} + {SMOOTHING} * {prior}) / (uses - is_labelled + {SMOOTHING})"
        return f"sum(ln(try_divide({posterior}, {prior})))"

    lift_exprs = {
        f"lift_{n}": build_lift_expr(n, prior) for n, prior in enumerate(priors)
    }
    return (
        lookup(words, word_counts, "word", "inner")
        .groupBy("product_key")
        .agg(*alias_exprs(**lift_exprs))
    )
