"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them at exactly zero. In each epoch, every shard
of the sample trains from the broadcast optimizer state, and Spark averages the updates. A fifth of the sample is held
out to fit the temperature that turns logits into calibrated probabilities.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from basketworks.llm.columns import (
    carried,
    apply_document_udf,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.operators.ranking import with_position
from basketworks.workspace import materialize_table

UNDETERMINED = "und"
# Training collects and broadcasts two values per (language, observed feature) pair: 256 MB at this limit.
MAX_WEIGHTS = 1 << 25
MAX_LANGUAGES = 512
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. At most `texts_per_language` distinct texts are sampled for each language."""

    longest_ngram: int = 3
    feature_bits: int = 18
    texts_per_language: int = 3000
    texts_per_shard: int = 2000
    epochs: int = 3
    learning_rate: float = 0.5
    rate_smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.1

    def ngrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashed n-grams of the full lowercased text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        hashes_by_length = []
        for offset in range(self.longest_ngram):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            hashes_by_length.append(hashes >> np.uint32(32 - self.feature_bits))
        return np.unique(np.concatenate(hashes_by_length), return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` has one column per language, and `rows` maps each feature to its row.

    Row 0 is all zeros and is shared by all features without a weight.
    """

    training: Training
    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's L2-normalized sublinear TF-IDF vector as (row indices into `weights`, values)."""
        features, counts = self.training.ngrams(text)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf.take(features)
        return self.rows.take(features), values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = self.features(text)
        return (values @ self.weights.take(features, axis=0)).astype(np.float64)

    def with_weights(self, weights: np.ndarray) -> "LanguageModel":
        """Return a copy of the model that uses `weights`, with all-zero feature rows pruned."""
        is_nonzero = weights.any(axis=1)
        return replace(
            self,
            rows=_index_selected(is_nonzero)[self.rows],
            weights=np.vstack([weights[:1], weights[is_nonzero]]),
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probs = np.exp(_log_softmax(self.logits(text) / self.temperature))
        return self.languages[probs.argmax()], float(probs.max())


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict `lang_pred` and its probability, `score`, for each row of `docs` using only the text column.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model was fitted without
    labels. Ties are broken alphabetically, and duplicate rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_document_udf(
        lambda text: broadcast_model.value.predict(text),
        "lang_pred string, score double",
        sanitize_text(),
    )
    predictions_df = docs.select(carried(keep), prediction.alias("prediction")).select(
        "carried", "prediction.*"
    )
    return select_with_passthrough(predictions_df, "lang_pred", "score")


def fit_language_model(
    labelled_df: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Fit a model to rows (text, lang), ignoring those with no label or no letters and deduplicating the sample.

    The result is independent of row order and partitioning. Raises ValueError if there are more than `MAX_LANGUAGES`
    distinct labels or more than `MAX_WEIGHTS` (language, observed feature) pairs.
    """
    rows = labelled_df.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    rows = rows.filter(col("text").rlike(r"\p{L}")).withColumn("draw", xxhash64("text"))
    sample_keys = materialize_table(
        _sample_per_language(rows, config.texts_per_language)
    )
    label_counts = dict(sample_keys.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_LANGUAGES} distinct labels"
        )

    n_texts, doc_frequencies = _document_frequencies(rows, config)
    n_features = np.count_nonzero(doc_frequencies)
    if n_features * len(label_counts) > MAX_WEIGHTS:
        raise ValueError(
            f"{len(label_counts)} languages by {n_features} features are too many weights; lower feature_bits"
        )
    idf = (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)
    weights = np.zeros((1 + n_features, len(label_counts)), np.float32)
    model = LanguageModel(
        config, sorted(label_counts), idf, _index_selected(doc_frequencies > 0), weights
    )
    if not label_counts:
        return model
    sample = materialize_table(
        rows.join(broadcast(sample_keys), ["lang", "draw"]).distinct()
    )
    is_holdout = col("place") % CALIBRATION_EVERY == 0
    n_shards = math.ceil(sum(label_counts.values()) / config.texts_per_shard)
    model = model.with_weights(
        _fit_weights(sample.filter(~is_holdout), model, n_shards)
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def _sample_per_language(rows: DataFrame, n: int) -> DataFrame:
    """Return the `n` smallest distinct text hashes (`draw`) per language, with their rank (`place`).

    Ranking is distributed across all tasks, regardless of how many rows a language has.
    """
    ranked_df = with_position(
        rows.select("lang", "draw").distinct(), ["lang"], ["draw"]
    )
    return ranked_df.filter(col("position") <= n).select(
        "lang", "draw", col("position").alias("place")
    )


def _index_selected(mask: np.ndarray) -> np.ndarray:
    """Assign consecutive 1-based indices to the true entries of `mask`, and 0 to the rest."""
    return (np.cumsum(mask) * mask).astype(np.int32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _cells(array: np.ndarray) -> pa.RecordBatch:
    """Encode an array's nonzero entries as (flat index, value) rows for `_sum_partial_arrays`."""
    indices = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def _sum_partial_arrays(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task arrays in Spark, collecting only the result to the driver."""
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(shape)
    totals.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return totals


def _document_frequencies(
    rows: DataFrame, config: Training
) -> tuple[float, np.ndarray]:
    """Return the total document count and each feature's document frequency."""
    size = (1 << config.feature_bits) + 1

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's documents per feature, storing the total document count in the last entry."""
        doc_counts = np.zeros(size, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                doc_counts[config.ngrams(text.as_py())[0]] += 1
        yield _cells(doc_counts)

    doc_counts = _sum_partial_arrays(
        rows.select("text").mapInArrow(count_documents, "cell long, value double"),
        (size,),
    )
    return doc_counts[-1], doc_counts[:-1]


def _solve_ftrl_weights(
    adjusted_grad_sum: np.ndarray, squared_grad_sum: np.ndarray, config: Training
) -> np.ndarray:
    """Return the weights that minimize the FTRL objective, given the sums of adjusted and squared gradients."""
    quadratic_coef = (
        config.rate_smoothing + np.sqrt(squared_grad_sum)
    ) / config.learning_rate + config.l2
    return (
        np.clip(adjusted_grad_sum, -config.l1, config.l1) - adjusted_grad_sum
    ) / quadratic_coef


def _fit_weights(sample: DataFrame, model: LanguageModel, n_shards: int) -> np.ndarray:
    sc = sample.sparkSession.sparkContext
    config = model.training
    shards = sample.withColumn(
        "shard", pmod("draw", lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    shards = shards.sortWithinPartitions("place", "lang")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(config.epochs):
        broadcast_state = sc.broadcast((model, state))
        deltas = shards.mapInArrow(
            lambda batches, bc=broadcast_state: _train_ftrl_shard(batches, *bc.value),
            "cell long, value double",
        )
        state = state + (_sum_partial_arrays(deltas, state.shape) / n_shards).astype(
            np.float32
        )
        broadcast_state.unpersist()
    return _solve_ftrl_weights(*state, config)


def _train_ftrl_shard(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL pass over a shard in a fixed pseudo-random order, and yield the optimizer state delta."""
    config, state = model.training, start.copy()
    adjusted_grad_sum, squared_grad_sum = state
    one_hot_labels = dict(
        zip(model.languages, np.eye(len(model.languages), dtype=np.float32))
    )
    for row in (row for batch in batches for row in batch.to_pylist()):
        features, values = model.features(row["text"])
        old_sq_sum = squared_grad_sum[features]
        weights = _solve_ftrl_weights(adjusted_grad_sum[features], old_sq_sum, config)
        gradient = np.outer(
            values, np.exp(_log_softmax(values @ weights)) - one_hot_labels[row["lang"]]
        )
        squared_grad_sum[features] = new_sq_sum = old_sq_sum + gradient**2
        adjusted_grad_sum[features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
            / config.learning_rate
            * weights
        )
    yield _cells(state - start)


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss. Labels are smoothed as in Platt scaling to keep it finite."""
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)
    shape = (3, len(TEMPERATURES))

    def sum_log_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each temperature, count the texts and sum the log probabilities of the true label and of all labels."""
        totals = np.zeros(shape)
        fitted_model = broadcast_model.value
        for row in (row for batch in batches for row in batch.to_pylist()):
            log_probs = _log_softmax(
                fitted_model.logits(row["text"]) / TEMPERATURES[:, None]
            )
            totals[0] += 1
            totals[1] += log_probs[:, fitted_model.languages.index(row["lang"])]
            totals[2] += log_probs.sum(axis=1)
        yield _cells(totals)

    n_texts, true_log_prob_sum, all_log_prob_sum = _sum_partial_arrays(
        holdout_df.mapInArrow(sum_log_probs, "cell long, value double"), shape
    )
    return (
        float(TEMPERATURES[np.argmax(n_texts * true_log_prob_sum + all_log_prob_sum)])
        if n_texts.any()
        else 1.0
    )
