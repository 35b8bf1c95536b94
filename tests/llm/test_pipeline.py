import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketworks.llm import language, queries
from basketworks.llm.vocabulary import resolve_tokenizer_path
from basketworks.sinks.folders import read_published
from basketworks.workspace import materialize_table
from tests.faults import InjectedFailure, stop_at
from tests.llm.samples import documents, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df) -> list[list]:
    results = []
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        input_dtypes = docs_df.dtypes
        docs_df = materialize_table(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        results.append(docs_df.collect())
    return results


def test_each_stage_removes_expected_content_and_preserves_clean_documents(spark):
    clean_texts = {n: prose(n, 90) for n in range(12)}
    passage = prose(50, 60)
    texts = clean_texts | {
        20: None,
        21: "12 34 " * 60,
        22: prose(22, 10),
        23: "buy it now " * 40,
        24: clean_texts[1].upper(),
        25: f"{prose(25, 200)} {passage}",
        26: f"{passage} {prose(26, 200)}",
    }
    rows = [(n, text, "en", "good", len(text or "")) for n, text in texts.items()]
    rows += [rows[2], (30, prose(30, 90), None, None, None)]
    rows += [
        (40 + n, prose(40 + n, 9 if n else 90), "en", "spam", 0) for n in range(40)
    ]
    language_filtered, quality_filtered, doc_deduped, passage_deduped, packed = (
        collect_stage_results(spark, documents(spark, rows, SCHEMA))
    )

    def get_doc_ids(result: list) -> list[int]:
        return sorted(row.doc_id for row in result)

    assert get_doc_ids(language_filtered) == sorted(
        row[0] for row in rows if row[0] not in (20, 21)
    )
    assert get_doc_ids(quality_filtered) == sorted([*clean_texts, 2, 24, 25, 26, 30])
    assert (
        get_doc_ids(doc_deduped)
        == get_doc_ids(passage_deduped)
        == sorted(set(get_doc_ids(packed)))
        == [*clean_texts, 25, 26, 30]
    )
    final_docs = {row.doc_id: (row.text, row.n_chars) for row in passage_deduped}
    assert final_docs[26] == (prose(26, 200), len(prose(26, 200)))
    assert all(final_docs[n] == (texts[n], len(texts[n])) for n in [*clean_texts, 25])


def test_pipeline_resumes_after_failure_and_sequences_match_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    passage = prose(50, 60)
    long_text = prose(51, 60_000)
    clean_texts = {n: prose(n, 90) for n in range(6)} | {6: f"{long_text} {passage}"}
    rows = [
        (n, text, "en", "good", len(text))
        for n, text in (clean_texts | {7: f"{passage} {prose(7, 70)}"}).items()
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    with stop_at(queries, "packed_sequences"), pytest.raises(InjectedFailure):
        corpus_pipeline.deliver(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with stop_at(language, "fit_language_model"):
        corpus_pipeline.main(
            ["--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
        )

    texts = dict(
        read_published(spark, f"{tmp_path}/out/documents")
        .select("doc_id", "text")
        .collect()
    )
    assert texts == clean_texts | {7: prose(7, 70)}
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    )
    chunks_by_doc = {n: [] for n in texts}
    for row in read_published(spark, f"{tmp_path}/out/sequences").collect():
        for offset, length, doc_id in row.pieces:
            chunks_by_doc[doc_id].append(
                np.frombuffer(row.ids, "<u4")[offset : offset + length].tolist()
            )
    for doc_id, text in texts.items():
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        ]
        while chunks_by_doc[doc_id]:
            chunk = max(
                (
                    chunk
                    for chunk in chunks_by_doc[doc_id]
                    if token_ids[: len(chunk)] == chunk
                ),
                key=len,
            )
            chunks_by_doc[doc_id].remove(chunk)
            token_ids = token_ids[len(chunk) :]
        assert token_ids == []


def test_handles_empty_input(spark):
    assert collect_stage_results(spark, documents(spark, [], SCHEMA)) == [[]] * len(
        corpus_pipeline.STAGES
    )


def test_retains_most_sample_documents(spark, sample_dir):
    retained_count = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    assert (
        0.7
        < retained_count / spark.read.parquet(f"{sample_dir}/documents.parquet").count()
        < 0.95
    )
