"""Business rules as data: country names, regions, service codes, categories and calendar names.

Jobs take a ``Rules`` value. Start from a preset and change it with ``dataclasses.replace``, or
keep the changes in a JSON file and apply them with ``Rules.with_overrides``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

GUEST_KEY = -1
HOME_COUNTRY = "United Kingdom"
HOME_REGION = "UK"
UNKNOWN_COUNTRY = "Unknown"
SERVICE_CATEGORY = "SERVICE"
OTHER_CATEGORY = "OTHER"
MISSING_INVOICE = "<NA>"


@dataclass(frozen=True)
class Rules:
    """Rules for normalizing and classifying invoice lines.

    Attributes:
        country_aliases: source spelling -> canonical country name.
        regions: region -> its countries.
        default_region: fallback region for unlisted countries.
        service_codes: stock codes for postage, fees or adjustments rather than goods.
        service_code_pattern: optional regular expression matching additional service codes.
        category_patterns: category -> regular expression searched for in the upper-cased description;
            the first match wins.
        month_names: January to December.
        day_names: Monday to Sunday.
    """

    country_aliases: Mapping[str, str]
    regions: Mapping[str, Sequence[str]]
    default_region: str
    service_codes: Sequence[str]
    service_code_pattern: str | None
    category_patterns: Mapping[str, str]
    month_names: Sequence[str]
    day_names: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.month_names) != 12 or len(self.day_names) != 7:
            raise ValueError("Rules need twelve month names and seven day names.")

    def with_overrides(self, overrides: Mapping[str, Any]) -> "Rules":
        """Return a copy with the named attributes replaced."""
        unknown_fields = set(overrides) - {field.name for field in fields(self)}
        if unknown_fields:
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown_fields))}.")
        return replace(self, **overrides)


# The retailer's standard names, codes and keywords, used by the main load.
MAIN_RULES = Rules(
    country_aliases={
        "EIRE": "Ireland",
        "USA": "United States",
        "RSA": "South Africa",
        "Unspecified": UNKNOWN_COUNTRY,
        "": UNKNOWN_COUNTRY,
    },
    regions={
        HOME_REGION: (HOME_COUNTRY,),
        "Other": (UNKNOWN_COUNTRY,),
        "Europe": (
            "Ireland",
            "France",
            "Germany",
            "Spain",
            "Portugal",
            "Italy",
            "Belgium",
            "Netherlands",
            "Switzerland",
            "Austria",
            "Norway",
            "Sweden",
            "Finland",
            "Denmark",
            "Poland",
            "Czech Republic",
            "Greece",
            "Cyprus",
            "Malta",
            "Lithuania",
            "Iceland",
            "Channel Islands",
            "Lebanon",
            "European Community",
        ),
    },
    default_region="World",
    service_codes=(
        "POST",
        "MANUAL",
        "BANK CHARGES",
        "C2",
        "CRUK",
        "PADS",
        "AMAZONFEE",
        "ADJUST",
        "ADJUST2",
        "GIFT",
        "TEST001",
        "TEST002",
    ),
    service_code_pattern=r"\A\D{0,3}\z",
    category_patterns={
        "STORAGE": r"BAG|BASKET|BOX",
        "LIGHTING": r"LIGHT|LAMP|CANDLE|LANTERN",
        "KITCHEN": r"MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE|CUTLERY",
        "GIFT & STATIONERY": r"CARD|WRAP|GIFT|RIBBON|\bTAG\b|NOTEBOOK|PEN\b",
        "SEASONAL": r"CHRISTMAS|EASTER|VALENTINE|HALLOWEEN|ADVENT",
        "HOME DECOR": r"HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION|CUSHION|CANDLEHOLDER",
        "KIDS & TOYS": r"BABY|CHILD|KIDS|\bTOY\b|GAME|DOLL|PLAYHOUSE",
        "GARDEN": r"GARDEN|PLANT|FLOWER|GREENHOUSE",
    },
    month_names=(
        "Январь",
        "Февраль",
        "Март",
        "Апрель",
        "Май",
        "Июнь",
        "Июль",
        "Август",
        "Сентябрь",
        "Октябрь",
        "Ноябрь",
        "Декабрь",
    ),
    day_names=(
        "Понедельник",
        "Вторник",
        "Среда",
        "Четверг",
        "Пятница",
        "Суббота",
        "Воскресенье",
    ),
)

# The strict load uses narrower service codes and keywords, and English calendar names.
STRICT_RULES = replace(
    MAIN_RULES,
    service_codes=(
        "POST",
        "DOT",
        "M",
        "MANUAL",
        "BANK CHARGES",
        "C2",
        "CRUK",
        "PADS",
        "AMAZONFEE",
        "ADJUST",
        "ADJUST2",
        "D",
        "S",
        "B",
    ),
    service_code_pattern=None,
    category_patterns={
        "STORAGE": r"BAG|BASKET|BOX",
        "LIGHTING": r"LIGHT|LAMP|CANDLE|LANTERN",
        "KITCHEN": r"MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE",
        "GIFT & STATIONERY": r"CARD|WRAP|GIFT|RIBBON|TAG",
        "SEASONAL": r"CHRISTMAS|EASTER|VALENTINE|HALLOWEEN",
        "HOME DECOR": r"HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION",
        "KIDS & TOYS": r"BABY|CHILD|KIDS|TOY|GAME",
        "GARDEN": r"GARDEN|PLANT|FLOWER",
    },
    month_names=(
        "January",
        "February",
        "March",
        "April",
        "May",
        "June",
        "July",
        "August",
        "September",
        "October",
        "November",
        "December",
    ),
    day_names=(
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
)
