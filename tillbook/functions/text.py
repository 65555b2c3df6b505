"""Text normalization, tokenization and blocking keys for fuzzy name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    concat,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    substring,
    transform,
    translate,
    trim,
    xxhash64,
    zip_with,
)

_LATIN_LETTERS = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
_BASE_LETTERS = {
    letter: base
    for letter in _LATIN_LETTERS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def name_key(name: Column) -> Column:
    """Normalize a name: lowercase it, strip accents, and trim and collapse whitespace."""
    folded = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))


def split_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def typo_keys(key: Column) -> Column:
    """Generate hashed blocking keys so that name keys one edit apart share a hash.

    An edit is a substitution, deletion, insertion or adjacent transposition. Each hash encodes
    the name with a wildcard at one position. The wildcard is a tab, which name keys never contain.
    Every hash also includes the name's digits, because a different number is not a typo.
    """
    wildcard = lit("\t")

    def hash_variants(position: Column) -> Column:
        prefix = left(key, position)
        suffix = substr(key, position + 1)
        first = substring(suffix, 1, 1)
        second = substring(suffix, 2, 1)
        pair = concat(least(first, second), greatest(first, second))
        return array(
            xxhash64(concat(prefix, wildcard, suffix)),
            xxhash64(concat(prefix, wildcard, substr(suffix, lit(2)))),
            xxhash64(concat(prefix, wildcard, pair, wildcard, substr(suffix, lit(3)))),
        )

    hashes = flatten(transform(sequence(lit(0), length(key)), hash_variants))
    digits = array_repeat(regexp_replace(key, "[^0-9]+", ""), 3 * (length(key) + 1))
    return array_distinct(zip_with(hashes, digits, lambda x, y: xxhash64(x, y)))
