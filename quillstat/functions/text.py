"""Column expressions for cleaning and tokenizing text lines.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, numbers and underscores.
# Every other character, apostrophes included, separates words.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_PATTERN = WORD_CHAR + "+"

# A hashtag is '#' followed by a maximal run of word characters.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove a single trailing carriage return (CRLF files read as LF)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column | str, line_no: Column | str) -> Column:
    """Remove a leading byte-order mark, only on line 1 of a file."""
    line, line_no = _col(line), _col(line_no)
    return (F.when((line_no == 1) & line.startswith(BYTE_ORDER_MARK),
                   line.substr(F.lit(2), F.length(line)))
            .otherwise(line))


def clean_line(line: Column | str, line_no: Column | str) -> Column:
    """A raw line as read from a file: one trailing CR and a line-1 BOM removed."""
    return strip_bom(strip_one_cr(line), line_no)


def base_name(path: Column | str) -> Column:
    """Everything after the last '/' of a path or URL, query string included."""
    return F.substring_index(_col(path), "/", -1)


def words(line: Column | str) -> Column:
    """The array of words of a line, case kept, in order of appearance."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def long_words(line: Column | str, min_length: int) -> Column:
    """The words of at least ``min_length`` code points, case kept.

    A leftmost-greedy match of ``min_length`` or more word characters
    always starts at the beginning of a maximal run and consumes all of
    it, so this yields exactly the long maximal runs and never builds the
    short words at all.
    """
    pattern = WORD_CHAR + "{" + str(min_length) + ",}"
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def word_count(line: Column | str) -> Column:
    """Number of words in a line, without materializing them."""
    return F.regexp_count(_col(line), F.lit(WORD_PATTERN)).cast("bigint")


def hashtags(text: Column | str) -> Column:
    """The array of hashtag bodies (without '#') of a text."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)


def marker_hits(line: Column | str, marker: str) -> Column:
    """How many single-space-separated tokens of the line equal ``marker`` exactly."""
    tokens = F.split(_col(line), " ", -1)
    return F.size(F.filter(tokens, lambda t: t == F.lit(marker)))


def drop_first_token(line: Column | str) -> Column:
    """The line minus its first space-separated token, the rest rejoined by single spaces.

    Splitting on single spaces and rejoining the tail gives back exactly
    the text after the first space, so no array is built; a line without
    a space gives the empty string.
    """
    line = _col(line)
    pos = F.instr(line, " ")
    return F.when(pos > 0, line.substr(pos + 1, F.length(line))).otherwise(F.lit(""))


def _accent_table() -> tuple[str, str]:
    """Precomposed accented letters and their base letters, by Unicode decomposition.

    Covers the Latin-1 to Latin Extended-B, Greek and Greek Extended
    blocks: every letter whose canonical decomposition starts with a
    different letter maps to that letter.
    """
    blocks = [range(0x00C0, 0x0250), range(0x0370, 0x0400), range(0x1F00, 0x2000)]
    src, dst = [], []
    for block in blocks:
        for cp in block:
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)[0]
            if (base != ch and unicodedata.category(ch).startswith("L")
                    and unicodedata.category(base).startswith("L")):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASES = _accent_table()


def fold_accents(line: Column | str) -> Column:
    """Text with combining marks removed and precomposed accented letters replaced.

    Composed (NFC) and decomposed (NFD) spellings of a word, and its
    accent-stripped spelling, all fold to the same text.
    """
    stripped = F.regexp_replace(_col(line), r"\p{M}+", "")
    return F.translate(stripped, ACCENTED, ACCENT_BASES)
