"""Mine whole-line log templates, with wildcards for variable tokens.

Lines are first grouped by *shape*: their text with numbers masked. Each common shape forms its own group. Rare shapes
with the same token count and numeric positions (a *frame*) are merged by the tokens that many of them share, which
handles names and other non-numeric fields. A group's template has a wildcard at each position where its lines differ.
Mining operates on token hashes, so only a few numbers per shape and position are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.text import WILDCARD, mask_numbers, split_words
from phrasewatch.operators.joins import join_lookup
from phrasewatch.session import materialize

# Minimum line count for a shape to be considered common.
COMMON_SHAPE_LINES = 10
# A token is shared if at least this number and this fraction of its frame's rare shapes have it at the same position.
MIN_SHARING_SHAPES = 3
MIN_SHARING_FRACTION = 0.2
# A rare shape with fewer shared tokens is too dissimilar to merge with other shapes.
MIN_SHARED_WORDS = 2

_SHAPE_KEY = ["words", "shape"]


def assign_templates(lines: DataFrame) -> DataFrame:
    """Return each non-blank line's word count (`words`), `template` and template line count (`template_lines`)."""
    tokenized = (
        lines.filter(F.trim("log") != "")
        .select(
            "message_id",
            split_words("log").alias("tokens"),
            F.xxhash64(mask_numbers("log")).alias("shape"),
        )
        .withColumn("words", F.size("tokens"))
    )
    positions = materialize(_summarize_positions(tokenized))
    template = F.zip_with(
        "tokens",
        "varies",
        lambda token, varies: F.when(varies, WILDCARD).otherwise(token),
    )
    return join_lookup(
        tokenized,
        _find_wildcard_positions(positions, materialize(_group_shapes(positions))),
        _SHAPE_KEY,
    ).select(
        "message_id",
        "words",
        F.array_join(template, " ").alias("template"),
        "template_lines",
    )


def _summarize_positions(tokenized: DataFrame) -> DataFrame:
    """Return the line count, min and max token hash, and numeric flag for each shape and token position."""
    return (
        tokenized.select(
            *_SHAPE_KEY, F.posexplode_outer("tokens").alias("place", "word")
        )
        .groupBy(*_SHAPE_KEY, "place")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.xxhash64("word")).alias("least"),
            F.max(F.xxhash64("word")).alias("greatest"),
            F.first(F.col("word").rlike("[0-9]")).alias("is_number"),
        )
    )


def _group_shapes(positions: DataFrame) -> DataFrame:
    """Return the `group` key of each rare shape that has enough shared tokens to be merged."""
    frame = F.bit_xor(F.xxhash64("place", "is_number")).over(
        Window.partitionBy(*_SHAPE_KEY)
    )
    rare = (
        positions.filter(F.col("lines") < COMMON_SHAPE_LINES)
        .withColumn("frame", frame)
        .filter(~F.col("is_number"))
    )
    token_counts = rare.groupBy("frame", "place", "least").agg(
        F.count("*").alias("shapes")
    )
    frame_counts = token_counts.groupBy("frame", "place").agg(
        F.sum("shapes").alias("frame_shapes")
    )
    shared_tokens = (
        token_counts.filter(F.col("shapes") >= MIN_SHARING_SHAPES)
        .join(frame_counts, ["frame", "place"])
        .filter(F.col("shapes") >= MIN_SHARING_FRACTION * F.col("frame_shapes"))
    )
    return (
        rare.join(shared_tokens, ["frame", "place", "least"])
        .groupBy(*_SHAPE_KEY)
        .agg(
            F.bit_xor(F.xxhash64("frame", "place", "least")).alias("group"),
            F.count("*").alias("shared_words"),
        )
        .filter(F.col("shared_words") >= MIN_SHARED_WORDS)
        .drop("shared_words")
    )


def _find_wildcard_positions(
    positions: DataFrame, shape_groups: DataFrame
) -> DataFrame:
    """Return each shape's wildcard mask (`varies`) and the line count of its template (`template_lines`)."""
    grouped = positions.join(shape_groups, _SHAPE_KEY, "left").withColumn(
        "group", F.coalesce("group", "shape")
    )
    token_hash = F.when(F.col("varies"), F.xxhash64(F.lit(WILDCARD))).otherwise(
        F.col("least")
    )
    groups = (
        grouped.groupBy("words", "group", "place")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        .withColumn("varies", F.col("least") != F.col("greatest"))
        .groupBy("words", "group")
        .agg(
            F.max("lines").alias("lines"),
            F.sort_array(F.collect_list(F.struct("place", "varies")))["varies"].alias(
                "varies"
            ),
            F.bit_xor(F.xxhash64("place", token_hash)).alias("text_key"),
        )
    )
    template_counts = groups.groupBy("words", "text_key").agg(
        F.sum("lines").alias("template_lines")
    )
    return (
        grouped.filter(F.col("place") == 0)
        .select(*_SHAPE_KEY, "group")
        .join(groups.join(template_counts, ["words", "text_key"]), ["words", "group"])
        .select(*_SHAPE_KEY, "varies", "template_lines")
    )
