"""String expressions. Trimming removes spaces only; tabs and line breaks are preserved."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

# Common placeholders for a missing value, in lowercase.
MISSING_MARKERS = ("", "null", "n/a", "na", "none")

_WORD_BREAK = r"[^\p{L}\p{N}]"
_PLAIN_TITLE = r"(?:[A-ZÀ-Ö][a-zà-ö]*(?:[ -]|\z))*+"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches, including a trailing newline. `.` matches newlines."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_missing_marker(text: Column) -> Column:
    """Check for a missing-value marker, ignoring case and padding. Returns null for null input."""
    trimmed = trim(text)
    is_short = octet_length(trimmed) <= max(map(len, MISSING_MARKERS))
    return is_short & lower(trimmed).isin(*MISSING_MARKERS)


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or a missing-value marker."""
    return coalesce(is_missing_marker(text), lit(True))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~is_missing_marker(text), text)


def is_padded(text: Column) -> Column:
    """Check whether `text` has a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def normal_id(text: Column) -> Column:
    """Normalize an identifier by trimming and uppercasing it."""
    return upper(trim(text))


def normalize_name(text: Column) -> Column:
    """Normalize a person's name for matching: trim, collapse repeated spaces and lowercase."""
    return lower(regexp_replace(trim(text), " {2,}", " "))


def normal_postal_code(text: Column) -> Column:
    """Trim a postal code and strip the `.0` suffix that spreadsheets add to numbers."""
    code = trim(text)
    return when(code.endswith(".0"), left(code, length(code) - 2)).otherwise(code)


def title_case(text: Column) -> Column:
    """Capitalize every alphanumeric run: `same-day` becomes `Same-Day`.

    Spark's `initcap` only splits on spaces, so a temporary space is inserted after each word
    separator. Most labels are already in title case and skip this step.
    """
    spaced = regexp_replace(text, _WORD_BREAK, "$0 ")
    capitalized = regexp_replace(initcap(spaced), f"({_WORD_BREAK}) ", "$1")
    return when(full_match(text, _PLAIN_TITLE), text).otherwise(capitalized)


def normal_label(text: Column) -> Column:
    """Normalize a label by trimming it and converting it to title case."""
    return title_case(trim(text))


def value_shape(text: Column, keep_case: bool = True) -> Column:
    """Return a value's format mask: ASCII digits become `9`, ASCII letters `A` or `a`."""
    lower_mask = "a" if keep_case else "A"
    return translate(
        text,
        digits + ascii_uppercase + ascii_lowercase,
        "9" * 10 + "A" * 26 + lower_mask * 26,
    )
