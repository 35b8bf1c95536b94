"""Document-level and host-level quality filtering.

Documents with too few words or too much repetition are rejected outright. Symbols, duplicate lines and unusual word
lengths only count against the host, since an occasional table or code listing is legitimate. Each host's failure rate
is shrunk towards a beta prior fitted to all hosts, so a site is rejected for two thousand bad pages but not for two.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, sqrt, var_samp

from basketworks.llm.columns import (
    carried,
    origin,
    apply_document_udf,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.operators.skew import lookup_join
from basketworks.workspace import materialize_table

SYMBOLS = b"#*$%&|<>"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_rate: float = 0.5
    host_margin: float = 2.0

    def base_failed(self) -> Column:
        """Return a predicate for the failures that reject a document regardless of its host."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return a predicate for all failures that count towards a host's failure rate."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_line_share * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def evaluate_quality_by_host(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `SIGNALS`, `base_failed`, `kept`, `rule_failed` and `host_rate` for each row of `docs` (text, `host`).

    A document is kept unless it fails a base rule or `score_hosts` rejects its host. Null and empty texts have no words
    and fail. A null host has no rate and is never rejected. Duplicate rows are counted separately.
    """
    checked_df = materialize_table(_apply_quality_rules(docs, host, rules, keep))
    host_scores = score_hosts(checked_df, rules).select(
        "host", "host_rate", "host_rejected"
    )
    joined_df = lookup_join(
        checked_df, host_scores, ["host"], spread_by="origin", how="left"
    )
    flagged_df = joined_df.withColumn(
        "kept", expr("NOT base_failed AND host_rejected IS NOT TRUE")
    )
    return select_with_passthrough(
        flagged_df, *SIGNALS, "base_failed", "kept", "rule_failed", "host_rate"
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality_by_host` keeps, with all their columns.

    Signals are computed twice, but the texts are never materialized.
    """
    checked_df = _apply_quality_rules(docs, host, rules, docs.columns)
    rejected_hosts = (
        score_hosts(checked_df, rules).filter("host_rejected").select("host")
    )
    return select_with_passthrough(
        lookup_join(
            checked_df.filter("NOT base_failed"),
            rejected_hosts,
            ["host"],
            "origin",
            "left_anti",
        )
    )


def _apply_quality_rules(
    docs: DataFrame, host: str, rules: QualityRules, keep: Sequence[str]
) -> DataFrame:
    signals_schema = ", ".join(f"{name} long" for name in (*SIGNALS, "n_lines"))
    signals_df = docs.select(
        carried(keep),
        col(host).cast("string").alias("host"),
        origin(),
        apply_document_udf(_measure, signals_schema, sanitize_text()).alias("signals"),
    ).select("carried", "host", "origin", "signals.*")
    return signals_df.withColumns(
        {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
    )


def score_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate rows (host, rule_failed) into per-host `n_docs`, `n_failed`, smoothed `host_rate` and `host_rejected`.

    A host is rejected if its rate is more than `host_margin` posterior standard deviations above both `max_host_rate`
    and the prior mean.
    """
    by_host = checked_df.filter("host IS NOT NULL").groupBy("host")
    host_counts = materialize_table(
        by_host.agg(
            count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed")
        )
    )
    prior_mean, prior_strength = fit_prior(host_counts)
    posterior_strength = col("n_docs") + prior_strength
    rate = (col("n_failed") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = lower_bound > max(rules.max_host_rate, prior_mean)
    return host_counts.withColumns({"host_rate": rate, "host_rejected": is_rejected})


def fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta) from rows (n_docs, n_failed).

    Uses the method of moments, counting only the variance in excess of binomial noise. Hosts are weighted equally so
    that a very large one cannot dominate the prior.
    """
    rate = col("n_failed") / col("n_docs")
    [(mean, variance, noise)] = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).collect()
    if variance is None or mean in (0, 1) or noise == 1:
        return mean or 0.0, STRONGEST_PRIOR
    within_host_correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = (
        1 / within_host_correlation - 1
        if within_host_correlation > 0
        else STRONGEST_PRIOR
    )
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _measure(text: str) -> tuple[int, ...]:
    """Compute the `SIGNALS` and the non-blank line count. Splits bytes, so only ASCII whitespace separates words."""
    data = text.encode()
    words = data.split()
    n_whitespace = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = set()
    if len(trigram_counts) < len(words) - 2:
        for start, trigram in enumerate(zip(words, words[1:], words[2:])):
            if trigram_counts[trigram] > 1:
                repeated_positions.update(range(start, start + 3))
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )
