"""Business measures over the fact table, each defined once as a SQL aggregate."""

from tillstar.rules import GUEST_KEY

# Input columns required by the additive measures below.
MEASURE_INPUT_COLUMNS = ("is_return", "quantity", "gross_amount")

IS_SALE = "is_return = 0"
IS_RETURN = "is_return = 1"
IS_GUEST = f"customer_key = {GUEST_KEY}"
IS_IDENTIFIED = f"customer_key <> {GUEST_KEY}"


def total(value: str, condition: str = "true") -> str:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return f"coalesce(sum(IF({condition}, {value}, 0)), 0)"


def amount(condition: str = "true") -> str:
    """Sum ``gross_amount`` as an exact decimal over rows matching ``condition``."""
    return total("gross_amount", condition)


def distinct(value: str, condition: str) -> str:
    """Return the exact distinct count of non-null values in rows matching ``condition``."""
    return f"count(DISTINCT IF({condition}, {value}, NULL))"


def latest_value(value: str, timestamp: str) -> str:
    """Return the non-null ``value`` with the latest ``timestamp``, breaking ties by smallest value."""
    return first_by(value, f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {timestamp}")


def first_by(value: str, sort_key: str) -> str:
    """Return the non-null ``value`` with the smallest ``sort_key``, breaking ties by smallest value."""
    return f"min(IF({value} IS NULL, NULL, named_struct('order', {sort_key}, 'value', {value}))).value"


REVENUE = amount(IS_SALE)
GUEST_REVENUE = amount(f"{IS_SALE} AND {IS_GUEST}")
RETURNS = f"-{amount(IS_RETURN)}"
NET_REVENUE = amount()
UNITS = total("quantity", IS_SALE)

# ORDERS counts sales invoices only; INVOICES also includes returns.
ORDERS = distinct("invoice_no", IS_SALE)
INVOICES = "count(DISTINCT invoice_no)"

# BUYERS requires a sale; CUSTOMERS also includes return-only customers. All guests count as one customer.
BUYERS = distinct("customer_key", IS_SALE)
CUSTOMERS = "count(DISTINCT customer_key)"
