"""The star schema tables used by analytical queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.lookup import lookup_all
from tillstar.sources.inputs import read_tables
from tillstar.sources.store import Version

TABLE_NAMES = ("fact_sales", "dim_customer", "dim_product", "dim_country")


class Star(NamedTuple):
    """The fact table and its three keyed dimensions. Date attributes are derived from ``invoice_ts``, not joined."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    countries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from the ``wh_`` tables in ``data_dir``."""
        return cls(
            *read_tables(
                spark,
                data_dir,
                "wh_sales",
                "wh_customers",
                "wh_products",
                "wh_countries",
            )
        )

    @classmethod
    def stored(cls, version: Version) -> "Star":
        """Read the star schema from a store version written by the transform or load step."""
        return cls(*map(version.read, TABLE_NAMES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by SQL table name."""
        return dict(zip(TABLE_NAMES, self))

    def with_business_keys(self, lines: DataFrame) -> DataFrame:
        """Add ``country_name``, ``stock_code`` and ``customer_id`` to fact rows, with nulls for unmatched keys."""
        dimensions = {
            "country_key": self.countries.select("country_key", "country_name"),
            "product_key": self.products.select("product_key", "stock_code"),
            "customer_key": self.customers.select("customer_key", "customer_id"),
        }
        return lookup_all(lines, dimensions)
