"""Loader for the semicolon post dump.

A post line is ``epoch_ms;post_id;text;client`` with no quoting, so a ';'
inside the text (even the one in ``&amp;``) cuts it short. The loader keeps
every line: the analyses accept different lines (posts per hour needs a
time, mean length needs four fields), so each applies its own filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.functions.fields import field_at, parse_unsigned_bigint, split_fields

POST_SEP = ";"


def post_fields(line: str = "line"):
    """The split fields of a post line, empty and trailing fields kept."""
    return split_fields(line, POST_SEP)


def load_posts(post_lines: DataFrame) -> DataFrame:
    """Type the post dump: ``line_id, epoch_ms, post_id, text, n_fields``.

    ``epoch_ms`` is set only when field 0 is ASCII digits that fit BIGINT;
    ``post_id`` and ``text`` are NULL when the line has too few fields.
    """
    fields = post_fields()
    return post_lines.select(
        "line_id",
        parse_unsigned_bigint(field_at(fields, 0)).alias("epoch_ms"),
        field_at(fields, 1).alias("post_id"),
        field_at(fields, 2).alias("text"),
        F.size(fields).alias("n_fields"),
    )


def timed_posts(post_lines: DataFrame) -> DataFrame:
    """Lines that carry a usable time, as ``line_id, epoch_ms`` (field count unchecked)."""
    epoch = parse_unsigned_bigint(F.substring_index("line", POST_SEP, 1))
    return (post_lines.select("line_id", epoch.alias("epoch_ms"))
            .where(F.col("epoch_ms").isNotNull()))


def complete_posts(post_lines: DataFrame) -> DataFrame:
    """Lines with four or more fields, as ``line_id, text, client``; the time is unchecked."""
    fields = post_fields()
    return (post_lines.select("line_id", fields.alias("_f"))
            .where(F.size("_f") >= 4)
            .select("line_id", field_at("_f", 2).alias("text"), field_at("_f", 3).alias("client")))
