"""Monthly demand forecast per product, backtested on the most recent complete months.

The model is exponential smoothing with seasonal factors. Product-level sales are too intermittent to estimate
seasonality, so the factors are fitted per category. Demand is square-root transformed, which limits the
influence of a single bulk order and targets the typical month rather than the mean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.measures import IS_SALE, UNITS, total
from tillstar.operators.lookup import lookup
from tillstar.sources.scratch import checkpoint_dataframe

HORIZON_MONTHS = 3
# Weight of each month relative to the following month.
DECAY = 0.85
# Prior weight, in years, that shrinks each factor towards 1 (no seasonality) to stabilise short histories.
_SEASON_PRIOR = 0.5


def backtest(
    sales: DataFrame,
    products: DataFrame,
    horizon: int = HORIZON_MONTHS,
    decay: float = DECAY,
) -> DataFrame:
    """Return forecast and actual units for the ``horizon`` months before the latest, incomplete month.

    The model is trained on earlier months only. ``naive_units``, the last training month's demand, is the baseline.
    """
    demand = checkpoint_dataframe(
        sales.groupBy(
            "product_key",
            *alias_exprs(month="year(invoice_ts) * 12 + month(invoice_ts) - 1"),
        ).agg(*alias_exprs(units=UNITS, has_sale=f"bool_or({IS_SALE})"))
    )
    cutoff = (demand.agg(F.max("month")).first()[0] or 0) - horizon
    goods = products.filter("is_service = 0").select("product_key", "category")
    histories = checkpoint_dataframe(
        _build_demand_histories(demand, cutoff, horizon, decay).join(
            goods, "product_key"
        )
    )
    fitted = lookup(
        histories, _compute_seasonal_factors(histories, cutoff), "category", "inner"
    )
    normaliser = f"""aggregate(sequence(first_month, {cutoff - 1}), 0D,
                             (so_far, m) -> so_far + pow({decay}, {cutoff - 1} - m) * season[m % 12])"""
    test_months = fitted.selectExpr(
        "*", f"weighted / {normaliser} AS level"
    ).selectExpr("*", "posexplode(actuals)")
    month = f"({cutoff} + pos)"
    return test_months.selectExpr(
        "product_key",
        f"format_string('%04d-%02d', {month} div 12, {month} % 12 + 1) AS ym",
        "col AS actual_units",
        "naive_units",
        f"round(pow(level * season[{month} % 12], 2), 4) AS forecast_units",
    )


def _build_demand_histories(
    demand: DataFrame, cutoff: int, horizon: int, decay: float
) -> DataFrame:
    """Aggregate model inputs and holdout actuals into one row per product sold before month ``cutoff``."""
    sqrt_units = f"IF(month < {cutoff}, sqrt(greatest(units, 0)), 0)"
    by_season = ", ".join(
        total(sqrt_units, f"month % 12 = {month_index}") for month_index in range(12)
    )
    actuals = ", ".join(
        total("units", f"month = {cutoff + step}") for step in range(horizon)
    )
    histories = (
        demand.filter("has_sale")
        .groupBy("product_key")
        .agg(
            *alias_exprs(
                first_month="min(month)",
                weighted=f"sum({sqrt_units} * pow({decay}, {cutoff - 1} - month))",
                by_season=f"array({by_season})",
                naive_units=total("units", f"month = {cutoff - 1}"),
                actuals=f"array({actuals})",
            )
        )
    )
    return histories.filter(f"first_month < {cutoff}")


def _compute_seasonal_factors(histories: DataFrame, cutoff: int) -> DataFrame:
    """Compute twelve seasonal factors per category: calendar-month demand relative to the monthly average."""
    average = f"sum(aggregate(by_season, 0D, (a, b) -> a + b)) / ({cutoff} - min(first_month))"

    def factor_expr(month_index: int) -> str:
        n_years = f"floor(({cutoff - 1 - month_index}) / 12) - floor((min(first_month) - {1 + month_index}) / 12)"
        observed = f"coalesce(try_divide(sum(by_season[{month_index}]), {average}), 0)"
        return f"({observed} + {_SEASON_PRIOR}) / ({n_years} + {_SEASON_PRIOR})"

    return histories.groupBy("category").agg(
        *alias_exprs(season=f"array({', '.join(map(factor_expr, range(12)))})")
    )
