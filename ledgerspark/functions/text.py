"""Text normalization for matching spelling variants of names and descriptions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian legal entity suffixes, in normalized form.
LEGAL_FORMS = ("ltda", "sa", "me", "mei", "epp", "eireli", "cia")

_LATIN_LETTERS = map(chr, range(0xC0, 0x250))
_ACCENTED = "".join(
    c for c in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", c)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def fold(text: Column | str) -> Column:
    """Lowercase, strip accents and punctuation, collapse whitespace: ``S.A.`` becomes ``sa``."""
    # Uppercase first so letters without a single-character capital also match, e.g. ß and ss.
    unaccented = F.translate(F.lower(F.upper(text)), _ACCENTED, _UNACCENTED)
    stripped = F.regexp_replace(unaccented, r"[\x{0300}-\x{036F}\p{Cf}.']", "")
    return F.trim(F.regexp_replace(stripped, r"[\p{P}\p{Z}\s]+", " "))


def without_legal_form(folded: Column | str) -> Column:
    """Strip legal entity suffixes from a name normalized by ``fold``."""
    return F.regexp_replace(folded, rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++\z", "")


def words(text: Column | str) -> Column:
    """Tokenize text into normalized words in order, skipping numbers. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(fold(text), F.lit("")), F.lit(r"\p{L}+"), 0)
