"""Column expressions for trimming, cleaning and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space, and the separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only.

    ``btrim`` scans the whole string, so it is skipped in the common case of visible ASCII at both ends.
    """
    text = F.col(text) if isinstance(text, str) else text
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return F.coalesce(strip(text) == "", F.lit(True))


def filter_non_empty(items: Column | str) -> Column:
    """Remove nulls and empty strings from an array. A null array stays null."""
    return F.filter(items, lambda item: item != "")


def trim_and_deduplicate(items: Column | str) -> Column:
    """Trim array elements, then remove blanks and duplicates. A null array stays null."""
    return F.array_distinct(filter_non_empty(F.transform(items, strip)))


def remove_invisible_chars(text: Column | str) -> Column:
    """Remove invisible Unicode format characters, such as zero-width spaces."""
    return F.regexp_replace(text, r"\p{Cf}", "")


def vocabulary_of(term_id: Column | str) -> Column:
    """Extract the lowercase vocabulary prefix of a public id, e.g. 'core' from 'CORE:0000001'."""
    return F.lower(F.substring_index(term_id, ":", 1))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def trigrams(text: Column | str) -> Column:
    """Extract all overlapping trigrams (three consecutive code points) from the text."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)
