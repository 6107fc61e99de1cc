"""Generate a small retail dataset in which the edge cases allowed by the input tables occur frequently.

All values are synthetic, and malformed values are intentional.
"""

from random import Random

from tests.support import write_tables

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
INVOICES = [
    "1",
    "2",
    " 2\t",
    "3",
    "4",
    "C5",
    "c5",
    f"{NO_BREAK_SPACE}C6",
    "A7",
    "<NA>",
    "",
    " ",
    None,
]
CODES = [
    "10001",
    "10002a",
    " 10002A",
    "10003",
    "post",
    "M\t",
    "ZZ",
    "Q4",
    "GIFT",
    "木1",
    "🌿1",
    "9" * 33,
    "",
    None,
]
DESCRIPTIONS = [
    "MUG",
    " mug ",
    "GIFT TAG",
    "ÉTAGÈRE",
    "ASPEN",
    "TOYS",
    'BOX 12", "A"',
    "A|B",
    "L\\R\\",
    "TWO\nLINES",
    "CR\r\nLF",
    "LONG " * 120 + "LAMP",
    "#1",
    "",
    "\N{EM SPACE}",
    None,
]
COUNTRIES = [
    "United Kingdom",
    "France",
    " France\t",
    "EIRE",
    "Ireland",
    "eire",
    "USA",
    "Unspecified",
    "",
    None,
]
TIMES = [
    "2017-10-15 00:30:00",
    "2018-01-31 23:59:59",
    "2018-02-01 00:00:00",
    "2018-11-04 00:15:00",
    "2018-12-31 12:00:00",
    "2019-01-01 00:00:00",
    "2019-06-03 09:00:00",
    "2019-06-03 17:00:00",
    "2019-12-31 23:59:59",
    "2020-01-01 08:00:00",
    "2020-02-29 08:00:00",
]
DELIVERIES = [
    "2020-01-02 02:00:00",
    "2020-01-08 02:00:00",
    "2020-03-01 02:00:00",
    "2020-03-01 02:00:00.5",
]
SHEETS = ["Spring", "spring ", "a/b=c%20", "Лист 1", "007", ""]
# Text that tends to break delimited files.
EDGE_CASE_TEXTS = [
    "plain",
    " padded\t",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "Чемпионы 🌿",
    "#comment",
    "null",
    "nul\x00\n",
    "x" * 5000,
    "",
    None,
]
EDGE_CASE_VALUES = {
    "quantity": [
        "+3",
        " 4",
        "12.0",
        "2.5",
        "-0.5",
        "6 pcs",
        "1,200",
        "9" * 22,
        "1e2",
        "",
    ],
    "price": [
        "£2.5",
        ".85",
        "2e-3",
        "1.5E1",
        "NaN",
        "0.00004",
        "0.00005",
        "4.85 ",
        "100000000",
        "5.92000000000003",
    ],
    "customer_id": ["101.0", " 102.0", "102.5", "walk-in", " ", ""],
    "invoice_date": [
        "03/03/2019 13:12",
        "2019-02-30 10:00:00",
        " 2016-05-05 10:00:00 ",
        "2019-03-03",
        "44712.5",
        "",
    ],
}


def write_edge_case_tables(data_dir, seed):
    rng = Random(seed)
    return write_tables(
        data_dir,
        raw_sales=_generate_lines(rng, "_source_sheet", SHEETS[:3]),
        daily_feed=_generate_lines(rng, "_loaded_at", DELIVERIES, size=150),
        sheet_rows=[
            _inject_edge_cases(rng, row)
            for row in _generate_lines(rng, "_source_sheet", SHEETS)
        ],
        wh_sales=[_generate_sale(rng) for _ in range(250)],
        wh_customers=[
            dict(customer_key=-1, customer_id=None, is_guest=1, country="Unknown"),
            *(
                dict(customer_key=key, customer_id=rng.choice([100 + key, 101, None]))
                for key in range(1, 24)
            ),
        ],
        wh_products=[
            dict(
                product_key=key,
                stock_code=str(10000 + key),
                description=rng.choice(DESCRIPTIONS[:-1]),
                category=rng.choice(
                    ["KITCHEN", "LIGHTING", "kitchen", 'KID\'S, "NEW"', "OTHER", ""]
                ),
                is_service=int(key % 7 == 0),
            )
            for key in range(1, 45)
        ],
        wh_countries=[
            dict(country_name="United Kingdom", region="UK"),
            dict(country_name="France", region="Europe"),
            dict(country_name="Ireland", region="Europe"),
            dict(country_name="Côte d'Ivoire", region="World"),
            dict(country_name="Unknown", region="Other"),
            dict(country_key=9, country_name="Nowhere", region="Unused"),
        ],
    )


def _generate_lines(rng, metadata_col, metadata_values, size=300):
    lines = [
        {
            "invoice": rng.choice(INVOICES),
            "stock_code": rng.choice(CODES),
            "description": rng.choice(DESCRIPTIONS),
            "quantity": rng.choice([1, 1, 2, 100, 2**31, -1, -3, 0, None]),
            "invoice_date": rng.choice([*TIMES, None]),
            "price": rng.choice(
                [1, 2.5, 1.2345, 1.2346, 0.005, 0.002, 7.995, 0, -1, None]
            ),
            "customer_id": rng.choice([101, 101, 102, 103, 0, -5, 2**40, None]),
            "country": rng.choice(COUNTRIES),
            metadata_col: rng.choice(metadata_values),
        }
        for _ in range(size)
    ]
    duplicates = rng.choices(lines[:40], k=60)
    return (
        lines
        + duplicates
        + [{**line, metadata_col: rng.choice(metadata_values)} for line in duplicates]
    )


def _inject_edge_cases(rng, row):
    return {
        **row,
        **{
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.1
        },
    }


def _generate_sale(rng):
    is_return = rng.choice([0, 0, 0, 1])
    sign = -1 if is_return != (rng.random() < 0.05) else 1
    sale = dict(
        customer_key=rng.choice([-1, 1, rng.randint(2, 25)]),
        product_key=rng.choice([1, rng.randint(2, 47), rng.randint(2, 47)]),
        country_key=rng.choice([1, 1, 2, 3, 4, 5, 6]),
        invoice_no=rng.choice(["1", " 2\t", "3", "C5", "", str(rng.randint(10, 40))]),
        invoice_ts=rng.choice(TIMES),
        quantity=sign * rng.choice([1, 1, 2]),
        unit_price=rng.choice([0, 0.3, 4, 4, 250]),
        is_return=is_return,
    )
    return (
        {**sale, "date_key": 0, "gross_amount": 0.01} if rng.random() < 0.03 else sale
    )
