"""Tests for the LLM CLI commands. All texts and chat turns are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketworks.llm import cli, queries
from basketworks.llm.vocabulary import resolve_tokenizer_path
from basketworks.sinks.folders import read_published
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def run_command(spark, data_dir, *command: str) -> list:
    cli.main([*command, "--data-dir", str(data_dir), "--save-to", f"{data_dir}/result"])
    return read_published(spark, f"{data_dir}/result").collect()


@pytest.mark.parametrize("name", [function.__name__ for function in cli.COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--save-to" in capsys.readouterr().out


def test_published_sequences_contain_all_tokens(spark, tmp_path):
    texts = [prose(0, 700), prose(1, 30), None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    )
    expected = [
        token
        for text in texts
        for token in [*tokenizer.encode(text or "").ids, queries.END_OF_DOCUMENT]
    ]
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in run_command(spark, tmp_path, "training_sequences")
    ]
    assert sorted(np.concatenate(sequences)) == sorted(expected)
    assert max(map(len, sequences)) == 1024


def test_rerun_with_different_options_replaces_output(spark, tmp_path):
    documents(spark, ["one two three"]).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row.over_limit for row in run_command(spark, tmp_path, "document_token_counts")
    ] == [False]
    assert [
        row.over_limit
        for row in run_command(spark, tmp_path, "document_token_counts", "--limit", "2")
    ] == [True]


def test_conversations_are_published_as_text(spark, tmp_path):
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    schema = "conv_id long, turn int, role string, text string"
    documents(spark, turns, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    [row] = run_command(spark, tmp_path, "chat_texts")
    assert row.formatted == "### user: Hi</turn>\n### assistant: Hello</turn>\n"


def test_conversations_are_repaired_before_formatting(spark, tmp_path):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 5, "user", "Hello.")]
    schema = "conv_id long, turn int, role string, text string"
    documents(spark, turns, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    [row] = run_command(spark, tmp_path, "repaired_chat_texts")
    assert row.formatted == "### user: Hi.</turn>\n### assistant: Hello.</turn>\n"


def test_each_infilling_epoch_reads_only_stored_frames(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 5_000) for seed in range(10))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    run_command(spark, tmp_path, "framed_documents")
    infill_args = "infilling_texts", "--frames-dir", f"{tmp_path}/result", "--seed"
    first_epoch, second_epoch = (
        sorted(run_command(spark, tmp_path / "no_documents", *infill_args, seed))
        for seed in "12"
    )
    assert first_epoch == sorted(
        queries.infilling_texts(spark, str(tmp_path), seed=1).collect()
    )
    assert [row.text for row in first_epoch] != [row.text for row in second_epoch]
