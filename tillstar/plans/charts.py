"""Chart data for the report's twelve figures, in one long-format table usable by any plotting tool."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.analyses.cohorts import MATRIX_SIZE, retention_matrix
from tillstar.functions import alias_exprs
from tillstar.functions.exact import floor_log2, safe_divide
from tillstar.operators.ordering import SortedRows
from tillstar.operators.reshape import union_by_name
from tillstar.rules import HOME_COUNTRY
from tillstar.schemas import Schema, conform_to_schema
from tillstar.sources.store import Store, Version
from tillstar.warehouse import marts

SERIES = "series"
POINT_SCHEMA: Schema = {
    "figure": "string",
    "series": "string",
    "position": "bigint",
    "label": "string",
    "x": "double",
    "y": "double",
}
# Derived tables used only for plotting.
_COHORTS = "cohort_matrix"
_PARETO = "running_revenue"
_SCATTER = "customer_cells"


@dataclass(frozen=True)
class FigureSpec:
    """Defines a figure's data points as SQL expressions over the result table named by ``table``.

    Attributes:
        position: the sort order of the points along the axis.
        label: a point's tick label, or its colour group in a scatter plot.
        series: a mapping from series name to plotted value.
        x: the x coordinate, if the figure has a numeric axis.
        rows: a filter predicate selecting the rows to plot.
        last_position: the maximum position to include in a top-N figure.
    """

    table: str
    position: str
    label: str
    series: Mapping[str, str]
    x: str = "NULL"
    rows: str = "true"
    last_position: int | None = None

    def points(self, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{name}', double({expr})" for name, expr in self.series.items()
        )
        points_df = df.filter(self.rows).select(
            *alias_exprs(
                position=self.position,
                label=self.label,
                x=self.x,
                values=f"map({map_entries})",
            )
        )
        limited_df = (
            points_df.filter(f"position <= {self.last_position}")
            if self.last_position
            else points_df
        )
        return limited_df.selectExpr("*", "explode(values) AS (series, y)").filter(
            "y IS NOT NULL"
        )


def _position_sql(order_by: str) -> str:
    """Return SQL for a one-based row number.

    The window is unpartitioned, so use it only on small tables: one row per month, category, segment,
    grid cell or top country.
    """
    return f"row_number() OVER (ORDER BY {order_by})"


FIGURES = {
    "monthly_revenue": FigureSpec(
        "revenue_monthly",
        _position_sql("ym"),
        "ym",
        {
            "gross_revenue": "gross_revenue",
            "returns_amount": "returns_amount",
            "revenue_ma3": "revenue_ma3",
        },
    ),
    "monthly_orders": FigureSpec(
        "revenue_monthly",
        _position_sql("ym"),
        "ym",
        {"orders": "orders", "avg_order_value": "avg_order_value"},
    ),
    "monthly_returns": FigureSpec(
        "returns_monthly",
        _position_sql("ym"),
        "ym",
        {"returns_amount": "returns_amount", "returns_pct": "100 * returns_rate"},
    ),
    "calendar_months": FigureSpec(
        "seasonality_by_month", "month", "month_name", {"revenue": "revenue"}
    ),
    "weekdays": FigureSpec(
        "seasonality_by_dow",
        "day_of_week",
        "day_name",
        {"orders": "orders", "avg_order_value": "avg_order_value"},
    ),
    "pareto_curve": FigureSpec(
        _PARETO,
        "revenue_rank",
        "exact_class",
        {"cum_revenue_pct": f"100 * {safe_divide('earned', 'earned_total')}"},
        x="revenue_rank",
    ),
    "categories": FigureSpec(
        "revenue_by_category",
        _position_sql("revenue DESC, category"),
        "category",
        {"revenue": "revenue"},
    ),
    "best_sellers": FigureSpec(
        "top20_products",
        "revenue_rank",
        "label",
        {"revenue": "revenue"},
        last_position=15,
    ),
    "export_markets": FigureSpec(
        "top15_countries",
        _position_sql("revenue_rank"),
        "country_name",
        {"revenue": "revenue"},
        rows=f"country_name <> '{HOME_COUNTRY}'",
        last_position=12,
    ),
    "segments": FigureSpec(
        "rfm_segment_profile",
        _position_sql("total_monetary DESC, segment"),
        "segment",
        {"customers": "customers", "revenue_pct": "100 * revenue_share"},
    ),
    "customer_scatter": FigureSpec(
        _SCATTER,
        _position_sql("cluster_name, frequency_bin, monetary_bin"),
        "cluster_name",
        {"monetary": "monetary", "customers": "customers"},
        x="frequency",
    ),
    "cohort_retention": FigureSpec(
        _COHORTS,
        _position_sql("cohort_month"),
        "cohort_month",
        {f"+{index}": f"100 * m{index}" for index in range(MATRIX_SIZE)},
    ),
}


def publish_charts(results: Version, sales_df: DataFrame, store: Store) -> Version:
    """Write the points of all ``FIGURES`` to the ``series`` table, using the published results and the cohort mart."""
    tables = {
        _COHORTS: retention_matrix(marts.cohort_retention(sales_df)),
        _PARETO: running_revenue(results.read("abc_products")),
        _SCATTER: customer_cells(results.read("customer_rfm")),
    }
    tables |= {
        name: results.read(name)
        for name in {figure.table for figure in FIGURES.values()} - set(tables)
    }
    figure_dfs = (
        conform_to_schema(
            figure.points(tables[figure.table]).selectExpr("*", f"'{name}' AS figure"),
            POINT_SCHEMA,
        )
        for name, figure in FIGURES.items()
    )
    with store.rebuild() as draft:
        draft.write(SERIES, union_by_name(figure_dfs))
    return draft


def running_revenue(abc_products_df: DataFrame) -> DataFrame:
    """Compute exact cumulative revenue by rank as ``earned``. Rounded shares are too imprecise for a large catalogue."""
    ranked_df = abc_products_df.select("revenue_rank", "revenue", "exact_class")
    return SortedRows(ranked_df, ["revenue_rank"]).running_sums(earned="revenue")


def customer_cells(rfm_df: DataFrame) -> DataFrame:
    """Bin each tier's customers by log2 frequency and spend, returning the customer count and means per bin."""
    bins = alias_exprs(
        frequency_bin=floor_log2("frequency"), monetary_bin=floor_log2("monetary")
    )
    means = {
        name: safe_divide(f"sum({name})", "count(*)")
        for name in ("frequency", "monetary")
    }
    return rfm_df.groupBy("cluster_name", *bins).agg(
        *alias_exprs(customers="count(*)", **means)
    )
