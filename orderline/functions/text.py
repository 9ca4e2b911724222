"""Text and column name normalization."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, translate, trim, when

_NAME_SEPARATORS = "[^0-9a-z]+"

# Fast path for words of common characters separated by single spaces. Nearly all text is already
# normalized, and an anchored match costs a third as much as a replacement.
_WORD = r"[!-~¡-ᙿ]+"
_NORMALIZED_TEXT = rf"\A{_WORD}(?: {_WORD})*+\z"


def squeeze_whitespace(text: Column) -> Column:
    """Trim and collapse each run of Unicode whitespace to one space. Blank text becomes null."""
    collapsed = trim(regexp_replace(text, r"(?U)\s+", " "))
    return when(text.rlike(_NORMALIZED_TEXT), text).when(
        text.rlike(r"(?U)\S"), collapsed
    )


def normalize_name(name: str) -> str:
    """Convert a column name to a lowercase identifier: `Order Id` becomes `order_id`."""
    return re.sub(_NAME_SEPARATORS, "_", name.lower()).strip("_")


def normalize_heading(heading: Column) -> Column:
    """Apply the `normalize_name` rules to a column of header names."""
    lowered = translate(heading, string.ascii_uppercase, string.ascii_lowercase)
    return btrim(regexp_replace(lowered, _NAME_SEPARATORS, "_"), lit("_"))
