"""Column expressions for text normalization and date formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, rtrim, trim, when


def normalize_for_comparison(text: Column) -> Column:
    """Normalize text to emulate a database collation that ignores case and trailing spaces."""
    return rtrim(lower(text))


def normalize_words(text: Column) -> Column:
    """Lowercase text, collapse runs of commas and spaces into a single space, and trim it."""
    return trim(regexp_replace(lower(text), "[, ]+", " "))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss`, with fractional seconds only if non-zero."""
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def format_iso_date(timestamp: Column) -> Column:
    """Format a midnight timestamp as `YYYY-MM-DD`. Others keep their time to avoid data loss."""
    date = timestamp.cast("date")
    return when(timestamp == date, date.cast("string")).otherwise(
        format_iso_timestamp(timestamp)
    )
