"""Text expressions used when cleaning exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from msgpulse.schemas import NA_TOKENS


def clean_address(col: Column | str) -> Column:
    """Keep only ASCII digits; NULL (and digit-free text such as 'nan') gives ''.

    Leading zeros survive because the value stays text.  Several addressees in
    one field fuse into one digit string."""
    if isinstance(col, str):
        return F.expr(f"regexp_replace(coalesce(CAST(`{col}` AS STRING), ''), '[^0-9]', '')")
    return F.regexp_replace(F.coalesce(col.cast("string"), F.lit("")), "[^0-9]", "")


def deleted_flag(col: Column | str) -> Column:
    """True exactly when the trimmed text is 'true' in any case; NULL gives false."""
    if isinstance(col, str):
        return F.expr(f"coalesce(lower(trim(CAST(`{col}` AS STRING))) = 'true', false)")
    return F.coalesce(F.lower(F.trim(col.cast("string"))) == F.lit("true"), F.lit(False))


def null_tokens_to_null(col: Column | str, tokens=NA_TOKENS) -> Column:
    """NULL when the whole field is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)
