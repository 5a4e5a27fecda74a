"""Column expressions for splitting text into tokens, words and labels."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters and delimiters (ASCII only).
WORD_CHARACTERS = ascii_uppercase + ascii_lowercase + digits + "_"
WHITE_SPACE = " \t\n\x0b\f\r"
_ESCAPED_SPACE = WHITE_SPACE.encode("unicode_escape").decode()


def tokens(text: Column | str, lower: bool = False) -> Column:
    """Tokenize text into words, preserving order and duplicates.

    Only whitespace separates tokens. Any other character that is not an ASCII letter, digit or
    underscore is removed, so ``Don't stop-me`` yields ``Dont`` and ``stopme``.
    """
    # The JVM matches an enumerated character class with a lookup table, which is faster than ranges.
    cleaned = F.regexp_replace(text, f"[^{WORD_CHARACTERS}{_ESCAPED_SPACE}]", "")
    if lower:
        cleaned = F.translate(cleaned, ascii_uppercase, ascii_lowercase)
    return words(cleaned)


def words(text: Column | str) -> Column:
    """Split text on whitespace without normalizing the words."""
    return F.array_remove(F.split(text, f"[{_ESCAPED_SPACE}]"), "")


def split_labels(label_list: Column | str) -> Column:
    """Split a comma-separated list into non-empty labels, without trimming or deduplicating."""
    return F.array_remove(F.split(label_list, ","), "")


def adjacent_pairs(items: Column) -> Column:
    """Pair each array element (``word1``) with the next (``word2``, null for the last element)."""
    next_items = F.slice(items, 2, F.size(items))
    return F.arrays_zip(items.alias("word1"), next_items.alias("word2"))
