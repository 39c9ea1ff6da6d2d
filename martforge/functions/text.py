"""Text rules. Spark's ``trim`` strips the space character only, so tabs survive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c) -> Column:
    """Strip leading and trailing spaces (not tabs or other white space)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def is_blank(c) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when blank."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def sentence_case(c) -> Column:
    """First character upper-cased, the rest lower-cased; blank becomes NULL.

    Unlike ``initcap`` only the very first character is capitalised, so
    'AL-HASSAN' becomes 'Al-hassan' and 'NEW YORK' becomes 'New york'.
    """
    t = blank_to_null(c)
    return F.concat(F.upper(F.substr(t, F.lit(1), F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def upper_or_null(c) -> Column:
    """Trimmed and upper-cased; blank becomes NULL (country names)."""
    return F.upper(blank_to_null(c))


def default_if_blank(c, default: str) -> Column:
    """Trimmed text, or ``default`` when blank; case is kept (segment, category)."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def lower_or_default(c, default: str) -> Column:
    """Trimmed and lower-cased, or ``default`` when blank (status)."""
    return F.coalesce(F.lower(blank_to_null(c)), F.lit(default))


def imputed_email(email, customer_id: Column, prefix: str, domain: str) -> Column:
    """Trimmed, lower-cased email; a blank one becomes prefix + customer id + domain
    (NULL when the customer id is NULL)."""
    return (F.when(is_blank(email), F.concat(F.lit(prefix), customer_id, F.lit(domain)))
            .otherwise(F.lower(trim_spaces(email))))
