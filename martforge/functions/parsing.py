"""Lenient parsers for the text columns of the feeds.

Each parser returns NULL (dates) or zero (numbers) rather than failing, so a
malformed value never aborts a load. All of them trim spaces first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.text import trim_spaces

# Patterns end in \z (end of input): Java's $ would also match before a final line break.
# yyyy-m-d with 1-2 digit month and day, then the end or a space / 'T' and anything.
DATE_PATTERN = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\z"
# Optionally negative plain decimal, as accepted for discounts and prices.
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
# Optional sign, digits, optional fraction; group 1 is the integer part.
QUANTITY_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"


def parse_day(c) -> Column:
    """Date from text opening with yyyy-m-d naming a real day (year 1 or later), else NULL.

    Two regex passes: one to check the shape, one to cut the text down to y-m-d,
    which a strict parser then turns into a date (NULL for impossible days).
    """
    t = trim_spaces(c)
    ymd = F.regexp_replace(t, DATE_PATTERN, "$1-$2-$3")
    ok = t.rlike(DATE_PATTERN) & (F.substr(ymd, F.lit(1), F.lit(4)) != F.lit("0000"))
    return F.when(ok, F.try_to_date(ymd, "yyyy-M-d"))


def parse_percent(c) -> Column:
    """Discount in percent as decimal(5,2).

    '%' is removed and ',' read as the decimal point. A plain, optionally
    negative decimal is rounded half away from zero to two places; anything
    else, or a magnitude over 999.99, gives 0.00.
    """
    t = F.translate(trim_spaces(c), ",%", ".")
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,2)"))
    fits = F.abs(value) <= F.lit(999.99).cast("decimal(5,2)")
    return F.when(fits, value).otherwise(F.lit(0)).cast("decimal(5,2)")


def parse_quantity(c) -> Column:
    """Integer part of a signed decimal quantity; anything else or out of int range gives 0."""
    t = trim_spaces(c)
    whole = F.regexp_extract(t, QUANTITY_PATTERN, 1).try_cast("int")
    return F.coalesce(F.when(t.rlike(QUANTITY_PATTERN), whole), F.lit(0))


def parse_price(c) -> Column:
    """Price as decimal(10,2), half away from zero; malformed or overflowing text gives 0.00."""
    t = trim_spaces(c)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(10,2)"))
    return F.coalesce(value, F.lit(0).cast("decimal(10,2)"))
