"""Fuzzy matching helpers for person and place names, tolerant of case, accents and typos."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    trim,
    when,
    xxhash64,
)

from tallymark.functions.columns import ColumnOrName, column

# Accented lowercase Latin, Greek and Cyrillic letters, and their unaccented equivalents.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents and punctuation, and collapse whitespace."""
    unaccented = translate(lower(column(text)), _ACCENTED_LETTERS, _UNACCENTED_LETTERS)
    stripped = regexp_replace(unaccented, r"[\p{M}'’]", "")
    return trim(regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))


def plain_name(name: ColumnOrName) -> Column:
    """Strip any nickname or c/o line, put the given name first and apply :func:`normalize_text`."""
    stripped = regexp_replace(column(name), r'"[^"]*"|(?i:\bc/o\b).*', " ")
    return normalize_text(regexp_replace(stripped, r"\A([^,]*),([^,]*)\z", "$2 $1"))


def blocking_key_count(name: ColumnOrName) -> Column:
    """Return the number of keys :func:`blocking_key` produces for a normalized name."""
    return 2 + length(replace(column(name), lit(" ")))


def blocking_key(name: ColumnOrName, index: Column) -> Column:
    """Return the hashed blocking key at ``index`` for a normalized name.

    Names that differ by one typo, spacing or word order share a key. Key 0 hashes the name without
    spaces and key 1 its sorted words. Each remaining key deletes one character, which covers a
    substitution, deletion, insertion or adjacent transposition.
    """
    name = column(name)
    letters = replace(name, lit(" "))
    return xxhash64(
        when(index == 0, letters)
        .when(index == 1, array_join(sort_array(split(name, " ")), ""))
        .otherwise(overlay(letters, lit(""), index - 1, 1))
    )
