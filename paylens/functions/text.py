"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_STRING = "nan"

# With (?U), \s matches all Unicode whitespace; Spark's trim only removes ASCII spaces. Both
# patterns evaluate lookarounds only after matching whitespace, which keeps them fast and linear.
_OUTER_WHITESPACE_PATTERN = r"(?U)\s(?:(?<=\A\s)\s*+|(?<!\s\s)\s*+\z)"
_ITEM_WHITESPACE_PATTERN = r"(?U)\s(?:(?<![^,]\s)\s*+|(?<!\s\s)\s*+(?![^,]))"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase a string, replacing null with the string ``nan``."""
    return F.coalesce(F.lower(strip(text)), F.lit(NULL_STRING))


def split_on_commas(text: Column | str) -> Column:
    """Split a string on commas and strip each item, preserving empty items."""
    partially_stripped = F.replace(text, F.lit(", "), F.lit(","))
    return F.split(
        F.regexp_replace(partially_stripped, _ITEM_WHITESPACE_PATTERN, ""), ",", -1
    )
