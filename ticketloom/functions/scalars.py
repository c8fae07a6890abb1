"""Lenient conversions from dirty strings to typed values.

Null and unparseable input both return null, regardless of ANSI mode. Each cast is guarded by a
regex, which defines the accepted formats and avoids a JVM exception for every invalid value.
Common values take a fast path that uses cheaper checks and skips the regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    initcap,
    instr,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

# Values that mark a ticket as completed, plus an extended set with manually entered variants.
TRUE_WORDS = ("yes", "true")
EXTENDED_TRUE_WORDS = ("yes", "true", "y", "t", "1")

_YEAR = r"(?!0000)\d{4}"

# Manually entered date formats that `to_date` rejects.
EXTRA_DATE_FORMATS = ("MM/dd/yyyy", "yyyy/MM/dd", "dd.MM.yyyy", "yyyyMMdd")

_DATE_PARTS = {"yyyy": f"({_YEAR})", "MM": r"(\d\d)", "dd": r"(\d\d)"}


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Return whether the whole string matches, ignoring characters up to U+0020 at both ends."""
    return text.rlike(rf"\A[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z")


def _is_simple_number_candidate(text: Column) -> Column:
    """Return whether the string starts with 1-9 and contains no DEL, which casts would trim."""
    return (text >= "1") & (text < ":") & ~text.contains("\x7f")


def to_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, truncating decimals and rejecting scientific notation."""
    is_parseable = matches_trimmed(text, r"[+-]?(?:\d++\.?\d*+|\.\d++)")
    integer_part = when(is_parseable, regexp_replace(text, r"(\d*+)\.\d*+", "0$1"))
    use_fast_path = _is_simple_number_candidate(text) & ~text.contains(".")
    return when(use_fast_path, text).otherwise(integer_part).try_cast("int")


def to_float(text: Column) -> Column:
    """Parse a signed 32-bit float from a decimal number, `NaN` or infinity."""
    number_pattern = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[fFdD]?"
    is_parseable = matches_trimmed(
        text, rf"[+-]?(?:{number_pattern}|(?i:inf|infinity))|(?i:nan)"
    )
    return when(is_parseable, text.try_cast("float"))


def to_magnitude(text: Column) -> Column:
    """Return the absolute value of `to_float`, for measures where a minus sign is always a typo."""
    return F.abs(to_float(text))


def to_date(text: Column) -> Column:
    """Parse a date from yyyy, yyyy-m or yyyy-m-d, ignoring a time or comment after the day."""
    is_parseable = matches_trimmed(
        text, rf"{_YEAR}(?:-\d\d?(?:-\d\d?(?:[ T](?s:.*+))?)?)?"
    )
    use_fast_path = _is_simple_number_candidate(text) & (instr(text, "-") == 5)
    return when(use_fast_path | is_parseable, text).try_cast("date")


def date_pattern(date_format: str) -> tuple[str, str]:
    """Return the regex and ISO replacement for a format of `yyyy`, `MM`, `dd` and separators."""
    tokens = re.split(f"({'|'.join(_DATE_PARTS)})", date_format)
    parts = tokens[1::2]
    if sorted(parts) != sorted(_DATE_PARTS):
        raise ValueError(
            f"the layout {date_format!r} must have each of yyyy, MM and dd once"
        )
    pattern = "".join(_DATE_PARTS.get(token) or re.escape(token) for token in tokens)
    return pattern, "-".join(f"${parts.index(part) + 1}" for part in _DATE_PARTS)


def strip_prefix(text: Column, prefixes: Sequence[str]) -> Column:
    """Remove one of `prefixes`, if present, along with any whitespace before it."""
    return regexp_replace(
        text, rf"\A[\x00-\x20]*+(?:{'|'.join(map(re.escape, prefixes))})", ""
    )


def strip_suffix(text: Column, suffixes: Sequence[str]) -> Column:
    """Remove one of `suffixes`, if present, along with any whitespace after it."""
    return regexp_replace(
        text, rf"(?:{'|'.join(map(re.escape, suffixes))})[\x00-\x20]*+\z", ""
    )


def to_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in `date_format`, one digit per pattern letter; return null if invalid."""
    pattern, replacement = date_pattern(date_format)
    iso_date = when(
        matches_trimmed(text, pattern), regexp_replace(text, pattern, replacement)
    )
    return iso_date.try_cast("date")


def to_flag(
    text: Column, words: Sequence[str] = TRUE_WORDS, *, trim: bool = False
) -> Column:
    """Return true for any of `words` (ASCII case-insensitive) and false for other strings.

    Surrounding whitespace prevents a match unless `trim` is set; one trailing newline is allowed.
    """
    pattern = f"(?i:{'|'.join(map(re.escape, words))})"
    return matches_trimmed(text, pattern) if trim else text.rlike(rf"\A{pattern}\Z")


def to_name(text: Column) -> Column:
    """Lowercase a name and capitalise the first letter of each space-separated word."""
    # Handling null explicitly lets Spark rewrite a downstream null check as a check on the raw
    # column, which is pushed down to the scan and avoids repeating the case conversion.
    capitalised = coalesce(initcap(lower(text)), lit(""))
    return when(text.isNotNull(), capitalised).otherwise(None)


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null stays null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def format_month(date: Column, default: str | None = None) -> Column:
    """Format a date or timestamp as yyyy-MM, returning `default` for null."""
    month = substring(date.cast("string"), 1, 7)
    return month if default is None else coalesce(month, lit(default))


def format_signature(text: Column) -> Column:
    """Return a format mask with `9` for each ASCII digit and `a` for each run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]", "9")


def normalize_text(text: Column) -> Column:
    """Lowercase and trim the string, collapsing each run of whitespace to a single space."""
    return F.trim(regexp_replace(lower(text), r"[ \t\r\n\xA0]+", " "))
