"""Group conversation turns, in order, into rows of bounded size.

A typical conversation becomes a single row after one shuffle. A conversation that exceeds the turn or byte limit is
sorted across all tasks and split into sections by row position, so section sizes do not depend on turn numbering.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from basketworks.llm.columns import origin, sanitize_text
from basketworks.operators.ranking import with_position
from basketworks.operators.skew import lookup_join, spread
from basketworks.workspace import materialize_table

SECTION_TURNS = 256
SECTION_BYTES = 4 << 20
# Spark samples sort keys to compute range partition bounds, so keys hold only a text prefix and a full-text hash.
_SORT_PREFIX_CHARS = 64


class Sections(NamedTuple):
    """Single-section (`whole`) and multi-section (`split`) conversations, as (conv_id, section, is_whole, turns).

    `turns` is an array of (turn, role, text), and sections are numbered from 0.
    """

    whole: DataFrame
    split: DataFrame | None

    def together(self) -> DataFrame:
        """Return the union of both DataFrames."""
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def group_into_sections(
    turns: DataFrame,
    null_turns_first: bool,
    section_turns: int = SECTION_TURNS,
    section_bytes: int = SECTION_BYTES,
) -> Sections:
    """Group (conv_id, turn, role, text) rows into sections capped at `section_turns` turns and `section_bytes` of text.

    A text over the byte limit gets its own section. Null roles and texts become empty strings. Ties on `turn` are
    broken by role, then text prefix, then text hash, and duplicate rows are preserved. Rows with a null `conv_id` form
    one conversation.
    """
    turn = col("turn").cast("long").alias("turn")
    role = sanitize_text("role").alias("role")
    text = sanitize_text()
    sort_key = struct(
        turn.isNull() != null_turns_first,
        turn,
        role,
        text.substr(1, _SORT_PREFIX_CHARS),
        xxhash64(text),
    )
    keyed_turns = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        sort_key.alias("rank"),
        struct(turn, role, text.alias("text")).alias("said"),
    )
    max_turns_by_bytes = floor(
        section_bytes / greatest(F.max(octet_length("said.text")), lit(1))
    )
    conversation_sizes = keyed_turns.groupBy("conversation").agg(
        count("*").alias("n_turns"),
        greatest(least(max_turns_by_bytes, lit(section_turns)), lit(1)).alias(
            "capacity"
        ),
    )
    oversized = materialize_table(
        conversation_sizes.filter("n_turns > capacity").drop("n_turns")
    )
    if oversized.isEmpty():
        return Sections(
            _aggregate_sections(
                keyed_turns.withColumn("section", lit(0)).repartition("conversation"),
                True,
            ),
            None,
        )

    with_capacity = lookup_join(
        keyed_turns.select("*", origin()),
        oversized,
        ["conversation"],
        spread_by="origin",
        how="left",
    )
    unsplit_turns = (
        with_capacity.filter("capacity IS NULL")
        .withColumn("section", lit(0))
        .repartition("conversation")
    )
    ranked_turns = with_position(
        with_capacity.filter("capacity IS NOT NULL"),
        ["conversation"],
        ["rank", "origin"],
    )
    split_turns = spread(
        ranked_turns.withColumn("section", expr("(position - 1) div capacity")),
        "conversation",
        "section",
    )
    return Sections(
        _aggregate_sections(unsplit_turns, True),
        _aggregate_sections(split_turns, False),
    )


def _aggregate_sections(turns: DataFrame, is_whole: bool) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("rank", "said")))["said"]
    sections = turns.groupBy("conversation", "section").agg(sorted_turns.alias("turns"))
    section_index = col("section").cast("long")
    return sections.select(
        "conversation.conv_id", section_index, lit(is_whole).alias("is_whole"), "turns"
    )
