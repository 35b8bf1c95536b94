"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, crc32, sha2, size

from basketworks.llm import (
    bpe,
    chat,
    conversation_repair,
    host_quality,
    infilling,
    language,
    main_text,
    mixing,
    packing,
    simhash,
    suffix_dedup,
    token_counts,
    top_k,
)
from basketworks.llm.recipes import Recipe, read_recipe
from basketworks.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from basketworks.sinks.folders import read_published
from basketworks.workspace import materialize_table

ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and used to measure model accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report the removed spans."""
    return suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and a keep/drop decision based on them and on its source's quality."""
    return host_quality.evaluate_quality_by_host(
        read_corpus_table(spark, data_dir, "documents")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash (3-word shingles) and near-duplicate group, linking at Hamming distance <= 2."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top `k` neighbors by quantized inner product for each vector whose id is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded bytes."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    )
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    decoded = bpe.decode(encoded, vocabulary, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model, keep=("doc_id", "held_out"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds `limit` tokens, and how many characters fit."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(ENGLISH_VOCABULARY, tokenizer_dir)
    )
    prefix_counts = token_counts.prefix_token_counts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    n_tokens = token_counts.token_count(col("prefix_tokens"))
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        token_counts.longest_prefix_within(col("prefix_tokens"), limit).alias(
            "chars_within_limit"
        ),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and re-parse each conversation, returning counts and the SHA-256 of its turns and of its loss text."""
    return chat.audit_formatted_conversations(chat_texts(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation so that roles alternate with no blank or duplicate turns, and report the edits."""
    return conversation_repair.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode `repaired_conversations` back to the input schema: one row per turn, renumbered."""
    return conversation_repair.explode_repaired_turns(
        repaired_conversations(spark, data_dir)
    )


def repaired_chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the repaired conversations as training text, as in `chat_texts`."""
    return chat.format_conversations(repaired_turns(spark, data_dir))


def framed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each document into seekable frames. Publish them once and reuse them to build each epoch's examples."""
    return infilling.compress_frames(read_corpus_table(spark, data_dir, "documents"))


def infilling_texts(
    spark: SparkSession, data_dir: str, seed: int = 42, frames_dir: str | None = None
) -> DataFrame:
    """Convert documents to training text, applying the fill-in-the-middle (FIM) transform to about half of them."""
    framed_docs = (
        read_published(spark, frames_dir)
        if frames_dir
        else framed_documents(spark, data_dir)
    )
    examples = infilling.fill_in_middle(framed_docs, infilling.InfillingConfig(seed))
    return examples.withColumn("text", infilling.output_text(col("output"))).drop(
        "output"
    )


def infilling_round_trip(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return each document's FIM split points and format, with the SHA-256 of its training text and restored text."""
    examples = infilling.fill_in_middle(
        framed_documents(spark, data_dir), infilling.InfillingConfig(seed)
    )
    with_digests = examples.withColumn(
        "digests", infilling.output_digests(col("output"), col("form"))
    )
    return with_digests.select(*examples.drop("output").columns, "digests.*")


def _mix_by_recipe(
    docs: DataFrame,
    seed: int,
    recipe_path: str | None,
    tokenizer_dir: str | None,
    keep: list[str],
) -> DataFrame:
    """Return the `keep` columns of each copy sampled by a recipe, plus a row with null `copy` per unused document."""
    spark = docs.sparkSession
    recipe = read_recipe(spark, recipe_path) if recipe_path else Recipe()
    if recipe.vocabulary:
        vocabulary = read_vocabulary(
            resolve_tokenizer_path(recipe.vocabulary, tokenizer_dir)
        )
        prefix_counts = token_counts.prefix_token_counts(docs, vocabulary, keep)
        doc_sizes = materialize_table(
            prefix_counts.select(
                *keep, token_counts.token_count(col("prefix_tokens")).alias("size")
            )
        )
    else:
        doc_sizes = docs.select(*keep, mixing.word_count().alias("size"))
    weights = (
        recipe.weight_table(doc_sizes)
        if recipe.weights
        else mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.mix_sources(
        doc_sizes, weights, col("size"), recipe.mixture(seed), keep, with_unused=True
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    recipe: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample the corpus according to a recipe, returning one row per document copy.

    Without a recipe, the budget is the corpus word count and sources get round-robin weights 1, 2, 3, 1, ...
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return _mix_by_recipe(
        docs, seed, recipe, tokenizer_dir, ["doc_id", "source", "text"]
    ).filter("copy IS NOT NULL")


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    recipe: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report how much `mixed_documents` would sample from each source versus its target, without writing any text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.build_mix_report(
        _mix_by_recipe(docs, seed, recipe, tokenizer_dir, ["doc_id", "source"])
    )


def words_taken(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Count the words `mixed_documents` samples from each document, including repeats, with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize_table(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    weights = mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    mixture_config = mixing.MixtureConfig(seed=seed)
    copies = mixing.mix_sources(
        doc_sizes,
        weights,
        col("size"),
        mixture_config,
        keep=["doc_id"],
        with_unused=True,
    )
    n_sampled_words = count("copy") * col("size")
    return copies.groupBy("doc_id", "size", "source_size", "target").agg(
        n_sampled_words.alias("taken")
    )


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(ENGLISH_VOCABULARY, tokenizer_dir)
    )
    return packing.tokenize_and_chunk(docs, vocabulary, END_OF_DOCUMENT)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each chunk of `docs` a position in a 1,024-token sequence, replacing its token ids with their CRC-32."""
    return packing.pack_sequences(
        _chunk_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assemble the sequences described by `build_packing_manifest`, including their token ids."""
    return packing.assemble_sequences(
        packing.pack_sequences(_chunk_documents(docs, tokenizer_dir))
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 token ids, each listing the chunks it contains."""
    return packed_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
