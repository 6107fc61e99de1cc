"""Build the full dashboard page as one long-format table, using only the stored datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.dashboard import widgets
from tillstar.functions import alias_exprs
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import Schema, conform_to_schema
from tillstar.sources.store import Version

WIDGET_ENTRY_SCHEMA: Schema = {
    "selection": "string",
    "widget": "string",
    "position": "int",
    "label": "string",
    "value": "double",
}


def page(datasets: Version, selections: Mapping[str, widgets.Selection]) -> DataFrame:
    """Build the ``kpi``, ``month``, ``category``, ``country``, ``product`` and ``customers`` widgets per selection.

    ``position`` is the 1-based display order. Each selection's rows are independent of the other selections.
    """
    cube = datasets.read("cube")
    wide_kpis = widgets.headline_figures(cube, datasets.read("orders"), selections)
    map_entries = ", ".join(
        f"'{name}', double({name})" for name in wide_kpis.drop("selection").columns
    )
    kpis = wide_kpis.selectExpr(
        "selection",
        "'kpi' AS widget",
        f"posexplode(map({map_entries})) AS (place, label, value)",
    )
    charts = widgets.revenue_series(cube, selections).select(
        "*", *alias_exprs(widget="series", position="sort_order", value="revenue")
    )
    product_position = (
        "row_number() OVER (PARTITION BY selection ORDER BY overall_rank)"
    )
    products = widgets.product_table(datasets.read("products"), selections).select(
        "selection",
        *alias_exprs(
            widget="'product'",
            position=product_position,
            label="stock_code",
            value="revenue",
        ),
    )
    density = widgets.customer_density(datasets.read("customers")).select(
        *alias_exprs(
            widget="'customers'",
            position="row_number() OVER (ORDER BY frequency_bin, monetary_bin)",
            label="concat_ws(':', frequency_bin, monetary_bin)",
            value="customers",
        )
    )
    density_per_selection = density.withColumn(
        "selection", F.explode(F.lit(list(selections)))
    )
    widget_dfs = (
        kpis.withColumn("position", F.col("place") + 1),
        charts,
        products,
        density_per_selection,
    )
    return union_by_name(
        conform_to_schema(df, WIDGET_ENTRY_SCHEMA) for df in widget_dfs
    )
