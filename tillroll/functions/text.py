"""Text predicates and rewrites used by the cleaning jobs.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it runs inside whole-stage codegen with no Python on the
executors. Patterns use Java regex with ``\\A``/``\\z`` anchors so that a
trailing newline never sneaks through a "whole text" test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names accepted by the user cleaning job and their ISO codes.
COUNTRY_CODES = {
    "Germany": "DE",
    "United Kingdom": "GB",
    "United States": "US",
}

# Card expiry: month 01-12, a slash, two ASCII digits, nothing else.
EXPIRY_PATTERN = r"\A(0[1-9]|1[0-2])/[0-9]{2}\z"
# Store longitude: unsigned ASCII decimal, or the literal N/A.
COORDINATE_PATTERN = r"\A([0-9]+(\.[0-9]+)?|N/A)\z"
# Prefixes removed from a UUID spelling before it is checked (edge braces and hyphens go too).
UUID_PREFIXES = r"urn:|uuid:"
# A UUID already in canonical form: lower-case hex, hyphenated 8-4-4-4-12.
CANONICAL_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Phone separators: any Unicode whitespace, dots and hyphens.
PHONE_SEPARATORS = r"(?U)[\s.-]"
# Leading and trailing Unicode whitespace (plain trim() only removes spaces).
EDGE_WHITESPACE = r"(?U)\A\s+|\s+\z"
# Cell texts that a CSV reader treats as missing values.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(country: Column | str) -> Column:
    """Exact, case-sensitive lookup of a country name; anything else is null."""
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    return F.try_element_at(mapping, _c(country))


def is_valid_expiry(expiry: Column | str) -> Column:
    """True for a well-formed ``MM/YY`` text; null input gives null."""
    return _c(expiry).rlike(EXPIRY_PATTERN)


def is_valid_coordinate(value: Column | str) -> Column:
    """True for an unsigned decimal or ``N/A``; null input gives null."""
    return _c(value).rlike(COORDINATE_PATTERN)


def uuid_hex(value: Column | str) -> Column:
    """The characters left once ``urn:``/``uuid:``, edge braces and every hyphen are removed.

    Only values containing a colon go through the prefix pattern; braces and
    hyphens are removed with plain string functions, so the common spelling
    costs no regular expression at all.
    """
    v = _c(value)
    unprefixed = F.when(v.contains(":"), F.regexp_replace(v, UUID_PREFIXES, "")).otherwise(v)
    return F.replace(F.btrim(unprefixed, F.lit("{}")), F.lit("-"), F.lit(""))


def _is_hex32(h: Column) -> Column:
    return (F.length(h) == 32) & (F.length(F.translate(F.lower(h), "0123456789abcdef", "")) == 0)


def is_valid_uuid(value: Column | str) -> Column:
    """True when the text spells a UUID in any accepted form (32 hex digits once cleaned)."""
    return _is_hex32(uuid_hex(value))


def canonical_from_hex(h: Column) -> Column:
    """Lower-case 8-4-4-4-12 spelling from the cleaned characters ``h`` of a UUID; null unless 32 hex digits."""
    formatted = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    return F.when(_is_hex32(h), F.lower(formatted))


def canonical_uuid(value: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 spelling of a UUID, or null when it is not one.

    A value already in canonical form is returned after one anchored match;
    only other spellings go through the cleaning and reformatting.
    """
    v = _c(value)
    return F.when(v.rlike(CANONICAL_UUID_PATTERN), v).otherwise(canonical_from_hex(uuid_hex(v)))


def normalize_phone(phone: Column | str) -> Column:
    """Removes whitespace, dots and hyphens; keeps plus signs, brackets and letters."""
    return F.regexp_replace(_c(phone), PHONE_SEPARATORS, "")


def digits_only(value: Column | str) -> Column:
    """Keeps only the ASCII digits of a text."""
    return F.regexp_replace(_c(value), "[^0-9]", "")


def strip_literal(value: Column | str, token: str) -> Column:
    """Removes every occurrence of ``token`` from the text form of a value."""
    return F.replace(_c(value).cast("string"), F.lit(token), F.lit(""))


def trim_whitespace(value: Column | str) -> Column:
    """Strips leading and trailing Unicode whitespace (tabs and newlines too)."""
    return F.regexp_replace(_c(value), EDGE_WHITESPACE, "")


def missing_token_to_null(value: Column | str) -> Column:
    """Null for a cell whose whole text is a missing-value token."""
    v = _c(value)
    return F.when(~v.isin(MISSING_TOKENS), v)


def sentinel_to_null(value: Column | str, sentinel: str = "N/A") -> Column:
    """Null where the text equals ``sentinel``."""
    return F.nullif(_c(value), F.lit(sentinel))
