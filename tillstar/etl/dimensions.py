"""Build the four dimension tables from cleaned lines.

Surrogate keys start at 1 and follow business key order, so rebuilding from the same input produces the
same keys. Keys are assigned using a distributed sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.dates import date_key, day_of, iso_weekday, year_month
from tillstar.functions.measures import first_by, latest_value
from tillstar.functions.text import first_match, matches, name_at, recode
from tillstar.operators.ordering import SortedRows
from tillstar.operators.reshape import union_by_name
from tillstar.rules import (
    GUEST_KEY,
    MAIN_RULES,
    OTHER_CATEGORY,
    SERVICE_CATEGORY,
    UNKNOWN_COUNTRY,
    Rules,
)
from tillstar.schemas import STAR_TABLES, conform_to_schema


def country_dimension(lines: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Build the country dimension with one row per distinct country, mapped to its region."""
    country_names = lines.select("country_name").dropna().distinct()
    region_by_country = {
        country: region
        for region, countries in rules.regions.items()
        for country in countries
    }
    keyed = SortedRows(country_names, ["country_name"]).numbered("country_key")
    return keyed.withColumn(
        "region", recode("country_name", region_by_country, F.lit(rules.default_region))
    )


def product_dimension(lines: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Build the product dimension with each stock code's most frequent description and classification."""
    keyed = SortedRows(get_most_frequent_descriptions(lines), ["stock_code"]).numbered(
        "product_key"
    )
    return conform_to_schema(
        classify_products(keyed.fillna({"description": ""}), rules),
        STAR_TABLES["dim_product"],
    )


def get_most_frequent_descriptions(lines: DataFrame) -> DataFrame:
    """Return the most frequent non-null description per stock code, or null. Ties are broken lexicographically."""
    counts = lines.groupBy("stock_code", "description").count()
    return counts.groupBy("stock_code").agg(
        *alias_exprs(description=first_by("description", "-count"))
    )


def classify_products(products: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Derive ``is_service`` from the stock code and, for non-service products, ``category`` from the description."""
    stock_code = F.col("stock_code")
    is_service = stock_code.isin(list(rules.service_codes))
    if rules.service_code_pattern:
        is_service |= matches(stock_code, rules.service_code_pattern)
    keyword_category = first_match(
        F.upper("description"), rules.category_patterns, OTHER_CATEGORY
    )
    category = F.when(is_service, SERVICE_CATEGORY).otherwise(keyword_category)
    return products.withColumns(
        {"is_service": is_service.cast("int"), "category": category}
    )


def customer_dimension(lines: DataFrame) -> DataFrame:
    """Build the customer dimension with each customer's latest country and order metrics, plus one guest row."""
    keyed = SortedRows(customer_activity(lines), ["customer_id"]).numbered(
        "customer_key"
    )
    customers = keyed.select(
        "*",
        *alias_exprs(
            is_guest="0",
            first_order_date=day_of("first_ts"),
            last_order_date=day_of("last_ts"),
        ),
    )
    guest = lines.sparkSession.sql(
        f"SELECT {GUEST_KEY} AS customer_key, 1 AS is_guest, 0 AS orders_count"
    )
    return conform_to_schema(
        union_by_name([customers, guest]).fillna({"country": UNKNOWN_COUNTRY}),
        STAR_TABLES["dim_customer"],
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's latest country, first and last timestamps, and invoice count including returns.

    Finding the latest country requires a sort, so lines are pre-aggregated by customer and country.
    """
    identified = lines.filter("customer_id IS NOT NULL")
    by_customer_country = identified.groupBy("customer_id", "country_name").agg(
        *alias_exprs(first_ts="min(invoice_date)", last_ts="max(invoice_date)")
    )
    by_customer = by_customer_country.groupBy("customer_id").agg(
        *alias_exprs(
            country=latest_value("country_name", "last_ts"),
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
        )
    )
    return by_customer.join(
        identified.groupBy("customer_id").agg(
            *alias_exprs(orders_count="count(DISTINCT invoice)")
        ),
        "customer_id",
    )


def date_dimension(lines: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Build the date dimension over the full ``invoice_date`` range, including days without transactions."""
    date_range = (
        f"sequence({day_of('min(invoice_date)')}, {day_of('max(invoice_date)')})"
    )
    dates = lines.agg(*alias_exprs(span=date_range)).selectExpr(
        "explode(span) AS full_date"
    )
    weekday = iso_weekday("full_date")
    return dates.select(
        *alias_exprs(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            month_name=name_at("month(full_date)", rules.month_names),
            ym=year_month("full_date"),
            week_iso="weekofyear(full_date)",
            day_of_month="day(full_date)",
            day_of_week=weekday,
            day_name=name_at(weekday, rules.day_names),
            is_weekend=f"IF({weekday} >= 6, 1, 0)",
        )
    )
