"""Normalization of manually entered text.

Only ASCII is case-folded, so results do not depend on locale or Unicode version.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_identifier(text: Column | str) -> Column:
    """Normalize an account or tax number to uppercase ASCII letters and digits. Return null if the result is empty."""
    return F.nullif(F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", "")), F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim a platform or courier name and lowercase its ASCII letters. Return null if the result is empty."""
    # translate() is much slower than lower(), so use it only when there are non-ASCII characters to preserve.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.nullif(F.trim(lowercased), F.lit(""))
