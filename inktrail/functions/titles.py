"""Column expressions for matching, normalizing and repairing page and link titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each byte to the code point with the same value, so bytes round-trip losslessly.
BYTE_CHARSET = "ISO-8859-1"

_NORMALIZER = "com.ibm.icu.text.Normalizer"


def like_pattern(keyword: Column) -> Column:
    """Build a LIKE substring pattern for ``keyword``, with only ``%`` and ``_`` as wildcards."""
    return F.concat(
        F.lit("%"), F.replace(keyword, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )


def contains_topic(title: Column | str, topic: str, wildcards: bool = False) -> Column:
    """Check if a title contains the topic, ignoring case. The topic is never parsed as SQL."""
    text = F.lower(title)
    keyword = F.lower(F.lit(topic))
    return F.like(text, like_pattern(keyword)) if wildcards else text.contains(keyword)


def normalize_link_title(link_title: Column | str) -> Column:
    """Replace underscores with spaces so that link titles match page titles."""
    return F.replace(link_title, F.lit("_"), F.lit(" "))


def strip_namespace_prefix(title: Column, namespace: Column) -> Column:
    """Strip the namespace prefix from non-article page titles so that they match link titles."""
    return F.when(namespace == 0, title).otherwise(
        F.substr(title, F.instr(title, ":") + 1)
    )


def utf8_from_bytes(text: Column) -> Column:
    """Decode a string holding one byte per character as UTF-8, returning null if invalid."""
    return F.try_validate_utf8(F.encode(text, BYTE_CHARSET).cast("string"))


def repaired_title(title: Column) -> Column:
    """Repair a raw title: decode UTF-8 misread as ISO-8859-1, then remove SQL escapes."""
    may_be_mojibake = _has_non_ascii(title) & ~title.rlike(r"[^\x00-\xff]")
    decoded = F.coalesce(F.when(may_be_mojibake, utf8_from_bytes(title)), title)
    unescaped = F.regexp_replace(decoded, r"""\\(['"\\])""", "$1")
    return F.when(title.contains("\\"), unescaped).otherwise(decoded)


def title_words(title: Column | str) -> Column:
    """Split a title into lowercase alphanumeric tokens with accents removed.

    Spark has no built-in Unicode decomposition function, so this calls its bundled ICU library.
    """
    text = F.lower(title)
    decomposed = F.reflect(F.lit(_NORMALIZER), F.lit("decompose"), text, F.lit(False))
    unaccented = F.regexp_replace(decomposed, r"\p{M}+", "")
    normalized = F.when(_has_non_ascii(title), unaccented).otherwise(text)
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def _has_non_ascii(text: Column | str) -> Column:
    return F.octet_length(text) > F.length(text)
