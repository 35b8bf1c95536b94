"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and a budget is allocated by weight. A source's sampling rate is its target divided by its
size. Each document is emitted floor(rate) times, plus once more if a uniform value derived from its hash is below the
fractional part of the rate.

Documents are never grouped, so large sources cause no skew. Sources are never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketworks.functions.returns import finite, zero_if_null
from basketworks.llm.columns import (
    WHITE_SPACE,
    carried,
    origin,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.operators.ranking import with_position
from basketworks.operators.skew import lookup_join
from basketworks.workspace import materialize_table


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: the budget is `budget_share` times the corpus size, and `max_epochs` caps each source's rate."""

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.budget_share >= 0 and self.max_epochs > 0):
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words, a size measure that needs no tokenizer. Null text counts as 0."""
    return regexp_count(sanitize_text(text_col), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to the sources in code point order, nulls last."""
    sources_df = (
        docs.select(col("source").cast("string"))
        .distinct()
        .withColumn("corpus", lit(0))
    )
    ranked_df = with_position(sources_df, ["corpus"], [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked_df.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return the `source_size`, `weight`, `target` size and sampling `rate` for each `source` in `docs`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight until no
    source exceeds its cap. If all sources are capped, the mix stays under budget. Null is treated as a regular source.
    Missing, negative or non-finite weights count as 0, as do null or negative sizes. Duplicate weight rows are summed.
    """
    clean_weights_df = weights.select(
        _source_column(),
        greatest(finite(col("weight").cast("double")), lit(0)).alias("weight"),
    )
    combined_df = docs.select(_source_column(), _size_column(size)).unionByName(
        clean_weights_df, allowMissingColumns=True
    )
    totals_df = combined_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        zero_if_null(F.sum("weight")).alias("weight"),
    )
    sources_df = materialize_table(totals_df.filter("source_size IS NOT NULL"))
    size_cap = col("source_size") * float(config.max_epochs)
    target = least(
        col("weight")
        * _solve_size_per_weight(sources_df, size_cap, config.budget_share),
        size_cap,
    )
    rate = least(
        zero_if_null(try_divide(target, "source_size")), lit(float(config.max_epochs))
    )
    return sources_df.withColumns({"target": target, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    config: MixtureConfig = MixtureConfig(),
    keep: Sequence[str] = ("doc_id", "source", "text"),
    with_unused: bool = False,
) -> DataFrame:
    """Resample `docs` (doc_id, source) according to `weights` (source, weight), returning one row per sampled copy.

    `copy` numbers a document's copies from 1. `size` defaults to `word_count`, and `source_size`, `target` and `rate`
    come from `compute_sampling_rates`. `with_unused` adds a row with a null `copy` for each unsampled document.

    Sampling depends only on the seed, `doc_id`, source and size, so it is deterministic across runs and duplicate rows
    are sampled identically. Empty documents are sampled like any other.
    """
    size = word_count() if size is None else size
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(_source_column()).alias("key")
    rates_df = compute_sampling_rates(docs, weights, size, config).select(
        join_key, "source_size", "target", "rate"
    )
    uniform_draw = (
        shiftrightunsigned(
            xxhash64(lit(config.seed), "doc_id", _source_column(), _size_column(size)),
            11,
        )
        / 2**53
    )
    input_df = docs.select(
        carried(keep),
        join_key,
        _size_column(size),
        uniform_draw.alias("draw"),
        origin(),
    )
    joined_df = lookup_join(input_df, rates_df, ["key"], spread_by="origin")

    base_copies = floor("rate")
    n_copies = base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies))
    sampled_df = joined_df.withColumn(
        "copy", explode_outer(copy_numbers) if with_unused else explode(copy_numbers)
    )
    return select_with_passthrough(
        sampled_df, "copy", "size", "source_size", "target", "rate"
    )


def build_mix_report(sampled_df: DataFrame) -> DataFrame:
    """Summarize the output of `mix_sources` per source. It must have been run `with_unused` and have kept `source`.

    `taken` is the total sampled size, and `miss` is its relative error against the target, or null for a target of 0.
    `n_unused` counts how many of the `n_documents` were not sampled. `most_copies` is the maximum copies per document.
    """
    is_sampled = col("copy").isNotNull()
    source_stats_df = sampled_df.groupBy("source", "source_size", "target", "rate").agg(
        count_if(coalesce("copy", lit(1)) == 1).alias("n_documents"),
        count_if(~is_sampled).alias("n_unused"),
        coalesce(F.max("copy"), lit(0)).alias("most_copies"),
        F.sum(when(is_sampled, col("size")).otherwise(0)).alias("taken"),
    )
    return source_stats_df.withColumn("miss", try_divide("taken", "target") - 1)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _size_column(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0)).alias("size")


def _solve_size_per_weight(
    sources_df: DataFrame, size_cap: Column, budget_share: float
) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources.

    Each iteration runs one aggregation over the sources. It at least halves either the excess or the uncapped weight,
    so the loop converges in a few iterations.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
