"""String trimming, normalization and matching."""

import re
import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    unaccent_map = {"đ": "d"}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *diacritics = unicodedata.normalize("NFD", letter)
        if diacritics and letter.islower():
            unaccent_map[letter] = base
    return unaccent_map


_UNACCENT_MAP = _build_unaccent_map()


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce_empty(F.trim(text)) == ""


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check for a substring using Unicode-aware, case-insensitive matching."""
    return text.rlike(f"(?iu){re.escape(substring)}")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(text: Column | str) -> Column:
    """Lowercase the text, strip composed and decomposed accents, and replace đ with d."""
    unaccented = F.translate(
        F.lower(text), "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    return F.regexp_replace(unaccented, r"\p{Mn}+", "")


def hyphenate(normalized_text: Column | str) -> Column:
    """Join the runs of a-z and 0-9 with single hyphens. Expects text normalized by `fold`."""
    return F.btrim(F.regexp_replace(normalized_text, "[^a-z0-9]+", "-"), F.lit("-"))


def slugify(text: Column | str) -> Column:
    """Convert the text to a lowercase, unaccented, hyphenated URL slug."""
    return hyphenate(fold(text))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")
