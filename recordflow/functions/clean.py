"""Value cleaners for the people exports, as whole-column Spark expressions.

Null or blank input gives null unless a function says otherwise. Every
function here is idempotent where that makes sense (cleaning a cleaned value
changes nothing), which the tests check.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import (
    WHITESPACE_CLASS,
    blank_to_null,
    collapse_spaces,
    plain_number_pattern,
    round_n,
    strip,
    title,
)

# Known city spellings (stripped, lower-cased, single-spaced) and the name each
# stands for.
CITY_SYNONYMS = {
    "bangalore": "Bengaluru",
    "bengaluru": "Bengaluru",
    "gurgaon": "Gurugram",
    "gurugram": "Gurugram",
    "new delhi": "Delhi",
    "delhi ncr": "Delhi",
    "delhi": "Delhi",
    "noida": "Noida",
    "pune": "Pune",
}

# Date layouts tried in order: a full-match guard regex and the Spark pattern
# that parses it. Dashes are day-first, slashes month-first.
DATE_LAYOUTS = [
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$", "d MMMM yyyy"),
]

# Above this annual pay figure a value is taken to be rupees, not lakhs.
LAKH_THRESHOLD = 100.0
RUPEES_PER_LAKH = 100000.0
# Working hours in a month, for converting monthly rates to hourly.
HOURS_PER_MONTH = 176.0

TRUE_WORDS = ("y", "yes", "true")
FALSE_WORDS = ("n", "no", "false")

# An unsigned decimal: digits with an optional fraction.
_UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_RATE_PER_HOUR = rf"(?U)^({_UNSIGNED_DECIMAL})\s*/\s*hr$"
_RATE_PER_MONTH_K = rf"(?U)^({_UNSIGNED_DECIMAL})k\s*/\s*month$"


def city_key(c: Column) -> Column:
    """Lookup key of a city: stripped, lower-cased, single-spaced."""
    return collapse_spaces(F.lower(strip(c)))


def clean_city(c: Column, synonyms: dict[str, str] | None = None) -> Column:
    """Map known spellings to one name, otherwise title-case the stripped
    value keeping its inner whitespace. Blank gives null."""
    synonyms = CITY_SYNONYMS if synonyms is None else synonyms
    stripped = blank_to_null(strip(c))
    pairs = []
    for key, value in synonyms.items():
        pairs += [F.lit(key), F.lit(value)]
    lookup = F.try_element_at(F.create_map(*pairs), city_key(c)) if pairs else F.lit(None)
    return F.when(stripped.isNotNull(), F.coalesce(lookup, strip(title(c))))


def clean_phone(c: Column, country_code: str = "91") -> Column:
    """Reduce a typed mobile number to its ten national digits, or null.

    Keeps ASCII digits; drops a leading country code from 12 digits or a
    leading 0 from 11; the result must be exactly ten digits."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    cc_len = len(country_code)
    national = (
        F.when((F.length(digits) == 10 + cc_len) & digits.startswith(country_code),
               F.substring(digits, cc_len + 1, 10))
        .when((F.length(digits) == 11) & digits.startswith("0"), F.substring(digits, 2, 10))
        .otherwise(digits)
    )
    return F.when(F.length(national) == 10, national)


def clean_email(c: Column) -> Column:
    """Strip and lower-case; blank gives null. Does not validate."""
    return blank_to_null(F.lower(strip(c)))


def clean_name(c: Column) -> Column:
    """Collapse whitespace runs, strip and title-case; blank gives null.

    Title case comes first: it reads its argument several times, and whitespace makes no
    difference to it."""
    return blank_to_null(strip(collapse_spaces(title(c))))


def clean_skills(c: Column, sep: str = ",") -> Column:
    """Split on ``sep``, strip and lower-case each piece, drop empties, remove
    repeats and sort by code point. Null or blank gives an empty list.

    Stripping every piece equals stripping the whole text once and splitting
    on the separator together with the whitespace around it; lower-casing
    the whole text equals lower-casing each piece. Written that way the
    expression needs no per-element lambda, so it compiles to native code.
    ``sep`` must not be whitespace."""
    text = F.lower(strip(F.coalesce(c, F.lit(""))))
    around = rf"(?U)[{WHITESPACE_CLASS}]*{re.escape(sep)}[{WHITESPACE_CLASS}]*"
    pieces = F.split(text, around, -1)
    return F.sort_array(F.array_distinct(F.array_remove(pieces, "")))


def clean_dates(c: Column, layouts=None) -> Column:
    """Parse a date written in one of several layouts, taking the first
    layout that matches in full and gives a real calendar date."""
    layouts = DATE_LAYOUTS if layouts is None else layouts
    text = strip(collapse_spaces(c))
    return F.coalesce(*[
        F.when(text.rlike(guard), F.try_to_date(text, fmt)) for guard, fmt in layouts
    ])


def plain_decimal(c: Column) -> Column:
    """The stripped text as a double when it is a plain decimal (optional
    sign, digits, optional fraction), else null."""
    text = strip(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))


def plain_whole_number(c: Column) -> Column:
    """The stripped text as an int when it is a plain decimal with an
    integral value ('3' and '3.0' give 3), else null."""
    value = plain_decimal(c)
    return F.when(value == F.floor(value), value.try_cast("int"))


def unify_salary(c: Column, threshold: float = LAKH_THRESHOLD) -> Column:
    """Annual pay in lakhs per annum plus the detected unit, as
    ``struct(value DOUBLE, scale STRING)``.

    Above ``threshold`` the figure is rupees (``raw_rupees``) and is divided by
    100,000; otherwise it is already lakhs (``lpa``). Text that is not a plain
    number is ``unparseable``; blank is (null, null). Two places."""
    text = strip(c)
    number = F.when(text.rlike(plain_number_pattern()), text.try_cast("double"))
    blank = c.isNull() | (text == "")
    value = (F.when(number > threshold, round_n(number / RUPEES_PER_LAKH, 2))
             .otherwise(round_n(number, 2)))
    scale = (F.when(blank, F.lit(None).cast("string"))
             .when(number.isNull(), "unparseable")
             .when(number > threshold, "raw_rupees")
             .otherwise("lpa"))
    return F.struct(F.when(~blank, value).alias("value"), scale.alias("scale"))


def unify_rate(c: Column, hours_per_month: float = HOURS_PER_MONTH) -> Column:
    """Pay rate in rupees per hour plus the detected form, as
    ``struct(value DOUBLE, scale STRING)``.

    ``N/hr`` is N (``per_hour``); ``Nk/month`` is N * 1000 / hours_per_month
    (``per_month_k``); anything else is ``unparseable``; blank is
    (null, null). Two places."""
    text = F.lower(strip(c))
    hourly = F.regexp_extract(text, _RATE_PER_HOUR, 1)
    monthly = F.regexp_extract(text, _RATE_PER_MONTH_K, 1)
    blank = c.isNull() | (text == "")
    is_hourly = text.rlike(_RATE_PER_HOUR)
    is_monthly = text.rlike(_RATE_PER_MONTH_K)
    value = (F.when(is_hourly, round_n(hourly.try_cast("double"), 2))
             .when(is_monthly, round_n(monthly.try_cast("double") * 1000.0 / hours_per_month, 2)))
    scale = (F.when(blank, F.lit(None).cast("string"))
             .when(is_hourly, "per_hour")
             .when(is_monthly, "per_month_k")
             .otherwise("unparseable"))
    return F.struct(F.when(~blank, value).alias("value"), scale.alias("scale"))


def clean_status(c: Column) -> Column:
    """Strip and lower-case; whitespace-only gives '' and null stays null."""
    return F.lower(strip(c))


def clean_boolean(c: Column) -> Column:
    """y/yes/true -> true, n/no/false -> false, anything else -> null."""
    key = F.lower(strip(c))
    return F.when(key.isin(*TRUE_WORDS), F.lit(True)).when(key.isin(*FALSE_WORDS), F.lit(False))


def skills_text(skills: Column) -> Column:
    """Source-table form of a skill list: joined with ', ', '' when empty."""
    return F.array_join(skills, ", ")


def person_skills_text(skills: Column) -> Column:
    """Persons form of a skill list: joined with ', ', null when empty."""
    return blank_to_null(F.array_join(skills, ", "))
