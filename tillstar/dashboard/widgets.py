"""Dashboard widget queries. Multiple filter selections are evaluated in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analyses.rfm import IS_PAYING
from tillstar.functions import alias_exprs
from tillstar.functions.exact import floor_log2, safe_divide
from tillstar.functions.measures import total
from tillstar.operators.reshape import literal_rows, union_by_name

TOP_COUNTRIES = 10
TOP_PRODUCTS = 15


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. Date bounds are inclusive, and None disables a filter."""

    first_day: date | None = None
    last_day: date | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def keeps_cell(self) -> Column:
        """Return a predicate that matches cube rows passing all filters."""
        start_date = self.first_day or date.min
        end_date = self.last_day or date.max
        conditions = [
            F.expr(
                f"full_date BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
            )
        ]
        for col_name, values in (
            ("region", self.regions),
            ("category", self.categories),
        ):
            if values is not None:
                conditions.append(F.col(col_name).isin(list(values)))
        return reduce(and_, conditions)


def get_filter_options(cube: DataFrame) -> DataFrame:
    """Return the date range, regions and categories available as filter options."""
    grouped = cube.groupBy("region", "category").agg(
        *alias_exprs(
            date_min="string(min(min(full_date)) OVER ())",
            date_max="string(max(max(full_date)) OVER ())",
        )
    )
    options = grouped.unpivot(
        [], grouped.columns, "filter_name", "filter_value"
    ).distinct()
    return options.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY filter_name ORDER BY filter_value) AS sort_order",
    )


def headline_figures(
    cube: DataFrame, orders: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute revenue, returns, order and unit KPIs for each selection.

    Orders cannot be broken down by category, so the count covers all orders in the date range for
    the countries that remain in the filtered cube.
    """
    all_selections = literal_rows(
        cube.sparkSession, zip(selections), {"selection": "string"}
    )
    return (
        union_by_name(
            [_aggregate_country_metrics(cube, orders, selections), all_selections]
        )
        .groupBy("selection")
        .agg(
            *alias_exprs(
                revenue=total("revenue"),
                returns_amount=total("returns_amount"),
                returns_pct=f"coalesce({safe_divide('100 * sum(returns_amount)', 'sum(revenue)')}, 0)",
                orders=total("orders"),
                avg_order_value=f"coalesce({safe_divide('sum(revenue)', 'sum(orders)')}, 0)",
                units=total("units"),
            )
        )
    )


def revenue_series(cube: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Aggregate each selection's revenue by month, category and top countries, with a sort order for plotting."""
    stack_expr = "stack(3, 'month', ym, 'category', category, 'country', country_name) AS (series, label)"
    unpivoted = _explode_by_selection(
        cube, selections, Selection.keeps_cell
    ).selectExpr("selection", stack_expr, "revenue")
    totals = unpivoted.groupBy("selection", "series", "label").agg(
        *alias_exprs(revenue="sum(revenue)")
    )
    window = "PARTITION BY selection, series ORDER BY IF(series = 'month', 0, revenue) DESC, label"
    ranked = totals.selectExpr(
        "selection",
        "series",
        "label",
        f"row_number() OVER ({window}) AS sort_order",
        "revenue",
    )
    return ranked.filter(f"series <> 'country' OR sort_order <= {TOP_COUNTRIES}")


def product_table(
    products: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Return the top products per selection. Only the category filter applies, and an empty one matches all."""
    filtered = _explode_by_selection(products, selections, _product_predicate)
    ranked = filtered.selectExpr(
        "*", "row_number() OVER (PARTITION BY selection ORDER BY overall_rank) AS place"
    )
    columns = (
        "selection",
        "overall_rank",
        "stock_code",
        "description",
        "category",
        "revenue",
        "units",
    )
    return ranked.filter(f"place <= {TOP_PRODUCTS}").select(*columns)


def customer_density(customer_rfm: DataFrame) -> DataFrame:
    """Group customers into log2 bins of frequency and spend, keeping the result small for any customer count."""
    bins = alias_exprs(
        frequency_bin=floor_log2("frequency"), monetary_bin=floor_log2("monetary")
    )
    grouped = customer_rfm.filter(IS_PAYING).groupBy(*bins)
    return grouped.agg(
        *alias_exprs(customers="count(*)", total_monetary="sum(monetary)")
    )


def _aggregate_country_metrics(
    cube: DataFrame, orders: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Sum measures and orders per selection and country. Unset date bounds default to the cube's date range."""
    min_date, max_date = (
        cube.agg(agg_fn("full_date")).scalar() for agg_fn in (F.min, F.max)
    )
    orders_with_bounds = orders.withColumns({"since": min_date, "until": max_date})

    def order_predicate(selection: Selection) -> Column:
        start_date = selection.first_day or F.col("since")
        end_date = selection.last_day or F.col("until")
        return F.col("full_date").between(start_date, end_date)

    filtered_cube = _explode_by_selection(cube, selections, Selection.keeps_cell)
    grouped = union_by_name(
        [
            filtered_cube,
            _explode_by_selection(orders_with_bounds, selections, order_predicate),
        ]
    ).groupBy("selection", "country_name")
    sum_exprs = alias_exprs(
        **{
            name: f"sum({name})"
            for name in ("revenue", "returns_amount", "units", "orders")
        }
    )
    return grouped.agg(*sum_exprs).filter("revenue IS NOT NULL")


def _product_predicate(selection: Selection) -> Column:
    return (
        F.col("category").isin(list(selection.categories))
        if selection.categories
        else F.lit(True)
    )


def _explode_by_selection(
    df: DataFrame,
    selections: Mapping[str, Selection],
    predicate_fn: Callable[[Selection], Column],
) -> DataFrame:
    """Emit each row once per matching ``selection``. Unmatched rows are filtered first to allow predicate pushdown."""
    conditions = {
        name: predicate_fn(selection) for name, selection in selections.items()
    }
    selection_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    filtered = df.filter(reduce(or_, conditions.values()))
    return filtered.select(F.explode(selection_names).alias("selection"), "*").filter(
        "selection IS NOT NULL"
    )
