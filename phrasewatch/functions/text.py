"""Line and word tokenization. Only U+0020 delimits words; tabs and no-break spaces are treated as word characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "<*>"

# Matches every Unicode line boundary. CRLF counts as a single line ending.
LINE_ENDING_REGEX = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x85\u2028\u2029]"

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The atomic group stops at the first digit and prevents backtracking, so very long words are scanned only once.
_WORD_WITH_DIGIT_REGEX = " (?>[^ 0123456789]*)[^ ]+"


def split_lines(text: Column | str) -> Column:
    """Split text into lines. A trailing line ending doesn't add an empty line, and empty text has no lines."""
    parts = F.split(text, LINE_ENDING_REGEX)
    return F.slice(
        parts, 1, F.size(parts) - (F.element_at(parts, -1) == "").cast("int")
    )


def strip(line: Column | str) -> Column:
    """Strip all leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(line, F.lit(WHITESPACE))


def split_words(text: Column | str) -> Column:
    """Split text into words, discarding the spaces."""
    return F.array_remove(F.split(text, " "), "")


def split_words_with_spaces(text: Column | str) -> Column:
    """Split text into words with their trailing spaces, so that joining a slice preserves the original spacing."""
    return F.regexp_extract_all(text, F.lit("[^ ]+ *"), 0)


def join_word_slice(
    words: Column | str, start: Column | int, length: Column | int
) -> Column:
    """Join `length` consecutive words from `split_words_with_spaces`, beginning at the 1-based index `start`."""
    return F.rtrim(F.concat_ws("", F.slice(words, start, length)))


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text))


def drop_first_word(pattern: Column | str) -> Column:
    """Remove the first word and the spaces after it from a multi-word pattern."""
    return F.ltrim(F.substr(pattern, F.instr(pattern, " ")))


def drop_last_word(pattern: Column | str) -> Column:
    """Remove the last word and the spaces before it from a multi-word pattern."""
    return F.rtrim(
        F.left(
            pattern, F.length(pattern) - F.length(F.substring_index(pattern, " ", -1))
        )
    )


def pad_with_spaces(text: Column | str) -> Column:
    """Add a space on each side, so that a padded pattern matches a padded line only at word boundaries."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def mask_numbers(line: Column | str) -> Column:
    """Replace each word containing an ASCII digit with a wildcard, and join the words with single spaces."""
    normalized = F.concat_ws(" ", F.lit(""), split_words(line))
    return F.ltrim(F.regexp_replace(normalized, _WORD_WITH_DIGIT_REGEX, f" {WILDCARD}"))


def first_csv_field(row: Column) -> Column:
    """Extract and unquote the first field of a CSV row. Return null if its opening quote is unterminated."""
    quoted = F.get(F.regexp_extract_all(row, F.lit(r'\A"((?:[^"]++|"")*+)"'), 1), 0)
    return F.when(
        row.startswith('"'), F.replace(quoted, F.lit('""'), F.lit('"'))
    ).otherwise(F.substring_index(row, ",", 1))
