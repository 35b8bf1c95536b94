r"""Repair conversations so that an optional system turn is followed by pairs of user and assistant turns.

A turn is classified by the first fault that applies: *blank* (only whitespace), *duplicate* (same role and text as an
earlier turn in the conversation) or *truncated* (does not end in `.`, `!` or `?`). Blank and duplicate turns are always
deleted. The rest are kept, reassigned a role or deleted, and empty turns are inserted, to minimize the total edit
cost; see `alignment` for the costs.

Spark detects the faults and rebuilds the turns. Only a conversation's shape, one character per turn, is sent to Python.
Sections of a very long conversation are aligned in separate tasks for every possible preceding role, then chained.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    zip_with,
)

from basketworks.llm.alignment import (
    FORCED_DELETION,
    Aligner,
    Alignment,
    chain_alignments,
)
from basketworks.llm.columns import WHITE_SPACE, apply_document_udf
from basketworks.llm.sections import SECTION_TURNS, group_into_sections
from basketworks.operators.ranking import with_position
from basketworks.workspace import materialize_table

FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
_NO_FAULT = "."
_PLAN_TYPE = "struct<cost: long, audit: string, target: string, sources: array<int>>"
_OPTIONS_TYPE = "array<struct<before: string, after: string, cost: long, audit: string, target: string>>"


def repair_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Repair rows (conv_id, turn, role, text), returning one row per conversation, or per `section` if not `is_whole`.

    `repaired` holds the new turns as (role, text). `audit` has one letter per edit (Keep, Rerole, Delete, Insert) and
    `cost` is their total cost; ties are broken by the ASCII order of `audit`. `roles`, `faults` and `turn_numbers`
    describe the original turns. Roles are matched by their first character.

    Null roles and texts are treated as empty. Null turn numbers sort first, and ties break as in `group_into_sections`.
    A repeated row counts as a duplicate. Rows with a null `conv_id` form one conversation. The result does not depend
    on `section_turns`.
    """
    whole_sections, split_sections = group_into_sections(
        turns, null_turns_first=True, section_turns=section_turns
    )
    aligner = Aligner()
    repaired = _apply_repair_plans(_plan_whole_conversations(whole_sections, aligner))
    return (
        repaired
        if split_sections is None
        else repaired.unionByName(
            _apply_repair_plans(_plan_split_conversations(split_sections, aligner))
        )
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into rows (conv_id, turn, role, text), numbered consecutively from 0.

    A conversation with no remaining turns produces no rows. Numbering of split conversations is distributed across tasks.
    """
    conversation_key = struct("conv_id").alias("conversation")
    exploded_turn = posexplode("repaired").alias("turn", "said")
    turns = materialize_table(
        repaired.select(conversation_key, "section", "is_whole", exploded_turn)
    )
    ranked = with_position(
        turns.filter("NOT is_whole"), ["conversation"], ["section", "turn"]
    )
    renumbered = ranked.withColumn("turn", col("position") - 1).select(*turns.columns)
    all_turns = turns.filter("is_whole").unionByName(renumbered)
    return all_turns.select(
        "conversation.conv_id", col("turn").cast("long"), "said.role", "said.text"
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` in one row per conversation, including any `conv_id` in `expected` with no turns.

    `gaps` counts the turn numbers missing between the minimum and maximum, and `illegal` counts adjacent turn pairs whose
    roles violate the grammar. `repaired_sha256` covers the `role:text` lines of the repaired turns.
    """
    lines = array_join(
        transform("repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    turn_numbers = col("turn_numbers")
    is_whole = col("is_whole")
    sections = repaired.select(
        *repaired.drop("is_whole", "repaired", "turn_numbers").columns,
        _count_missing_between(turn_numbers, turn_numbers).alias("gaps"),
        array_min(turn_numbers).alias("lowest"),
        array_max(turn_numbers).alias("highest"),
        when(is_whole, sha2(lines, 256)).alias("digest"),
        when(~is_whole, lines.cast("binary")).alias("lines"),
    )
    sorted_sections = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    with_digests = sorted_sections.mapInArrow(
        _compute_running_digests, sections.drop("lines").schema
    )
    if expected is not None:
        expected_ids = expected.select(col("conv_id").cast("long")).distinct()
        with_digests = with_digests.unionByName(expected_ids, allowMissingColumns=True)

    part = when(
        col("section").isNotNull(), struct(*with_digests.drop("conv_id").columns)
    )
    conversations = with_digests.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )

    def count_matches(pattern: str, column: str) -> Column:
        return regexp_count(array_join(f"parts.{column}", ""), lit(pattern)).cast(
            "long"
        )

    gaps_between_sections = _count_missing_between(
        array_compact("parts.highest"), array_compact("parts.lowest")
    )
    return conversations.select(
        "conv_id",
        (_array_sum(col("parts.gaps")) + gaps_between_sections).alias("gaps"),
        *[
            count_matches(code, "faults").alias(fault)
            for fault, code in FAULT_CODES.items()
        ],
        count_matches("(?!su|ua|au).(?=.)", "roles").alias("illegal"),
        _array_sum(col("parts.cost")).alias("cost"),
        array_join("parts.audit", "").alias("audit"),
        coalesce(try_element_at("parts.digest", lit(-1)), sha2(lit(""), 256)).alias(
            "repaired_sha256"
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _count_missing_between(ends: Column, starts: Column) -> Column:
    """Count the integers strictly between `ends[i]` and `starts[i + 1]`, summed over all `i`."""
    next_starts = F.slice(starts, 2, size(starts))
    return _array_sum(
        zip_with(
            ends, next_starts, lambda end, start: greatest(start - end - 1, lit(0))
        )
    )


def _hash_turns() -> Column:
    """Return a SHA-256 of each turn's role and text, so duplicates can be detected without shuffling the texts."""
    return transform(
        "turns",
        lambda turn: unhex(
            sha2(concat_ws(":", length(turn["role"]), turn["role"], turn["text"]), 256)
        ),
    )


def _diagnose_sections(sections: DataFrame) -> DataFrame:
    """Add `roles`, `faults` and `shape`. The input column `firsts` must hold the indices of first-occurrence turns."""

    def encode_role(turn: Column) -> Column:
        initial = turn["role"].substr(1, 1)
        return when(initial.isin("s", "u", "a"), initial).otherwise("o")

    def classify_fault(last_char: Column, turn_idx: Column) -> Column:
        return (
            when(last_char == "", FAULT_CODES["blank"])
            .when(~array_contains("firsts", turn_idx), FAULT_CODES["duplicate"])
            .when(~last_char.isin(".", "!", "?"), FAULT_CODES["truncated"])
            .otherwise(_NO_FAULT)
        )

    def encode_shape(role_code: Column, fault_code: Column) -> Column:
        return (
            when(fault_code == _NO_FAULT, role_code)
            .when(fault_code == FAULT_CODES["truncated"], upper(role_code))
            .otherwise(FORCED_DELETION)
        )

    last_chars = transform(
        "turns.text", lambda text: right(rtrim(text, lit(WHITE_SPACE)), lit(1))
    )
    with_codes = sections.withColumns(
        {
            "roles": transform("turns", encode_role),
            "faults": transform(last_chars, classify_fault),
        }
    )
    code_arrays = {
        "roles": col("roles"),
        "faults": col("faults"),
        "shape": zip_with("roles", "faults", encode_shape),
    }
    return with_codes.withColumns(
        {name: array_join(codes, "") for name, codes in code_arrays.items()}
    )


def _alignment_to_plan(alignment: Alignment) -> tuple:
    return *alignment, alignment.sources()


def _plan_whole_conversations(sections: DataFrame, aligner: Aligner) -> DataFrame:
    first_indices = transform(
        "identities", lambda turn_hash: array_position("identities", turn_hash) - 1
    )
    diagnosed = _diagnose_sections(
        sections.withColumn("identities", _hash_turns()).withColumn(
            "firsts", first_indices
        )
    )
    return diagnosed.withColumn(
        "plan",
        apply_document_udf(
            lambda shape: _alignment_to_plan(aligner.best(shape)),
            _PLAN_TYPE,
            col("shape"),
        ),
    )


def _plan_split_conversations(sections: DataFrame, aligner: Aligner) -> DataFrame:
    def compute_options(shape: str) -> list[tuple]:
        return [
            (*states, *alignment)
            for states, alignment in aligner.options(shape).items()
        ]

    def select_plans(section_options: list[list[dict]]) -> list[tuple]:
        by_states = [
            {
                (option.pop("before"), option.pop("after")): Alignment(**option)
                for option in options
            }
            for options in section_options
        ]
        return list(map(_alignment_to_plan, chain_alignments(by_states)))

    # A struct join key is null-safe, so rows with a null `conv_id` still match.
    join_key = struct("conv_id", "section").alias("key")
    sections = materialize_table(sections.select(join_key, "*"))
    turn_hashes = sections.select(
        "conv_id", "section", posexplode(_hash_turns()).alias("number", "identity")
    )
    first_occurrences = turn_hashes.groupBy("conv_id", "identity").agg(
        F.min(struct("section", "number")).alias("first")
    )
    first_indices = (
        first_occurrences.select("conv_id", "first.*")
        .groupBy(join_key)
        .agg(collect_list("number").alias("firsts"))
    )
    with_first_indices = sections.join(first_indices, "key", "left").withColumn(
        "firsts", coalesce("firsts", array())
    )
    diagnosed = _diagnose_sections(with_first_indices)

    aligned = diagnosed.select(
        "key",
        apply_document_udf(compute_options, _OPTIONS_TYPE, col("shape")).alias(
            "options"
        ),
    )
    conversation_options = aligned.groupBy("key.conv_id").agg(
        sort_array(collect_list(struct("key", "options"))).alias("runs")
    )
    plans = conversation_options.select(
        "runs.key",
        apply_document_udf(
            select_plans, f"array<{_PLAN_TYPE}>", col("runs.options")
        ).alias("plan"),
    )
    return diagnosed.join(plans.select(inline(arrays_zip("key", "plan"))), "key")


def _apply_repair_plans(sections: DataFrame) -> DataFrame:
    def build_repaired_turn(source_idx: Column, target_idx: Column) -> Column:
        turn = get("turns", source_idx)
        role_code = substring("plan.target", target_idx + 1, 1)
        role = when(turn["role"].startswith(role_code), turn["role"]).when(
            role_code == "u", "user"
        )
        return struct(
            role.otherwise("assistant").alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
        )

    return sections.select(
        "conv_id",
        "section",
        "is_whole",
        transform("plan.sources", build_repaired_turn).alias("repaired"),
        "plan.audit",
        "plan.cost",
        "roles",
        "faults",
        array_compact("turns.turn").alias("turn_numbers"),
    )


def _compute_running_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set `digest` on each section with `lines` to its conversation's running hash, since SHA-256 is sequential."""
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = batch["digest"].to_pylist()
        for row_idx in (
            row_idx for row_idx, digest in enumerate(digests) if digest is None
        ):
            if batch["section"][row_idx].as_py() == 0:
                hasher, separator = hashlib.sha256(), b""
            if lines := batch["lines"][row_idx].as_py():
                hasher.update(separator + lines)
                separator = b"\n"
            digests[row_idx] = hasher.hexdigest()
        yield batch.drop_columns(["digest", "lines"]).append_column(
            "digest", pa.array(digests, pa.string())
        )
