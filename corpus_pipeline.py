"""Pipeline that cleans raw documents and packs them into training sequences.

Each of the `STAGES` takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the last preserve
the input columns. The first stage drops null texts; nulls in other columns, duplicate rows, extra columns of any name
and empty input are all supported. Every stage processes the full text, regardless of length.

    python corpus_pipeline.py --data-dir data --output-dir out
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from basketworks.llm import host_quality, language, queries, simhash, suffix_dedup
from basketworks.session import build_session
from basketworks.sinks.folders import publish, get_published_path, read_published
from basketworks.workspace import materialize_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below `MIN_LANGUAGE_SCORE`.

    Documents exactly at the threshold are kept. If there are no training labels, only the letter check applies.
    """
    model = language.fit_language_model(docs.filter(~queries.is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    nested_docs = docs.select("text", struct("*").alias("document"))
    predictions = language.identify_language(nested_docs, model, keep=["document"])
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return host_quality.drop_low_quality(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, ring=simhash.HammingSearchConfig(max_distance=2)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and drop documents emptied as a result."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )
    deduped = suffix_dedup.remove_repeated_passages(
        nested_docs, keep=["document"]
    ).filter("n_removed_words = 0 OR text != ''")
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed_words") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens. Ties between equal-length chunks are broken by hash."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def deliver(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the cleaned `documents` and their packed `sequences` with token ids, and return the sequences.

    Intermediate outputs are published under `stages`. Stages that are already published are skipped, so an interrupted
    run resumes after its last completed stage. Use a new output directory for different input documents.
    """

    def load_or_run_stage(name: str, stage: Callable, docs: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}"
        if get_published_path(spark, path) is None:
            publish(stage(spark, docs, data_dir), path)
        return read_published(spark, path)

    *filter_stages, (_, last_cleaning_stage), _ = STAGES
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for name, stage in filter_stages:
        docs = load_or_run_stage(f"stages/{name}", stage, docs)
    return load_or_run_stage(
        "sequences",
        _build_sequences_with_ids,
        load_or_run_stage("documents", last_cleaning_stage, docs),
    )


def _build_sequences_with_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return queries.packed_sequences(docs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=deliver.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args(argv)
    deliver(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
