"""Column expressions for parsing tickers and tokenizing titles."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    translate,
)

DEFAULT_SERIES = "independent"

_SERIES_NAME = r"^[A-Z0-9]+"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def event_prefix(event_ticker: Column | str = "event_ticker") -> Column:
    """Extract an event's series: the leading uppercase letters and digits of its ticker."""
    return coalesce(regexp_substr(event_ticker, lit(_SERIES_NAME)), lit(DEFAULT_SERIES))


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def title_words(title: Column | str = "title", min_length: int = 1) -> Column:
    """Extract lowercased words (letters, numbers and underscores); null yields an empty array."""
    pattern = lit(f"{_WORD_CHARACTER}{{{min_length},}}")
    return regexp_extract_all(lower(coalesce(title, lit(""))), pattern, 0)


def title_terms(title: Column | str = "title") -> Column:
    """Extract the title words that are at least two code points long."""
    return title_words(title, min_length=2)
