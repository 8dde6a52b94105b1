"""Text functions: phone masking and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per Han character, or one per maximal run of other letters and
# digits; everything else separates tokens. Applied after Unicode lower-casing.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone_prefix(tel: str | Column) -> Column:
    """Seven stars, then the phone from its eighth character on; null stays null."""
    c = _col(tel)
    return F.when(c.isNotNull(), F.concat(F.lit("*******"), F.substring(c, 8, 1 << 30)))


def mask_phone_middle(tel: str | Column) -> Column:
    """First three characters, four stars, then the phone from its eighth character on."""
    c = _col(tel)
    return F.when(c.isNotNull(),
                  F.concat(F.substring(c, 1, 3), F.lit("****"), F.substring(c, 8, 1 << 30)))


def tokens(text: str | Column) -> Column:
    """Search tokens of a text as an array; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def keyword_tokens(keyword: str | None) -> Column:
    """Distinct tokens of a literal keyword; Catalyst folds this to a constant."""
    return F.array_distinct(F.coalesce(tokens(F.lit(keyword).cast("string")), F.array().cast("array<string>")))


def contains_all_tokens(doc_tokens: str | Column, query_tokens: Column) -> Column:
    """True when the query has tokens and every one occurs in the document."""
    d = _col(doc_tokens)
    return d.isNotNull() & (F.size(query_tokens) > 0) & (F.size(F.array_except(query_tokens, d)) == 0)
