"""Data skew tests. Spark's shuffle read metrics verify that no single task receives all rows of a hot key."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from basketworks.llm import (
    chat,
    conversation_repair,
    host_quality,
    language,
    mixing,
    packing,
    simhash,
    suffix_dedup,
)
from basketworks.operators.skew import SLICE_ROWS_SETTING
from basketworks.session import build_session
from basketworks.workspace import materialize_table
from tests.conftest import TEST_SETTINGS, TINY_SLICE_SETTINGS
from tests.llm.samples import NO_BROADCAST_SETTINGS, prose

N_ROWS = 2000


def fit_one_language(docs: DataFrame) -> int:
    texts = docs.select(
        concat(lit("text "), monotonically_increasing_id().cast("string")).alias(
            "text"
        ),
        "lang",
    )
    # All texts fit within the default sample limit. The shard size is scaled down to match the input.
    training_config = language.Training(
        feature_bits=5, texts_per_shard=N_ROWS // 10, epochs=1
    )
    return len(
        language.fit_language_model(materialize_table(texts), training_config).languages
    )


def seats_taken(docs: DataFrame) -> int:
    packed = packing.pack_sequences(docs.select("doc_id", lit(100).alias("length")))
    return len({(row.sequence_id, row.offset) for row in packed.collect()})


def rows_cut(docs: DataFrame) -> int:
    return (
        suffix_dedup.remove_repeated_passages(docs)
        .filter("n_removed_words = 50")
        .count()
    )


def make_single_turn_conversations(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id AS conv_id", "0 AS turn", "'user' AS role", "text")


def turns_formatted(docs: DataFrame) -> int:
    return (
        chat.audit_formatted_conversations(
            chat.format_conversations(
                make_single_turn_conversations(docs), section_turns=50
            )
        )
        .first()
        .n_turns
    )


def duplicate_turns(docs: DataFrame) -> int:
    repaired = conversation_repair.repair_conversations(
        make_single_turn_conversations(docs), section_turns=50
    )
    return conversation_repair.build_repair_report(repaired).first().duplicate


def copies_mixed(docs: DataFrame) -> int:
    return len(
        mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs, [1])).collect()
    )


# Case name -> (function to run on N_ROWS identical rows, expected result).
CASES = {
    "language": (fit_one_language, 1),
    "packing": (seats_taken, N_ROWS),
    "quality": (
        lambda docs: host_quality.evaluate_quality_by_host(docs).filter("kept").count(),
        N_ROWS,
    ),
    "groups": (
        lambda docs: simhash.find_near_duplicate_groups(docs)
        .filter("component_id = 7")
        .count(),
        N_ROWS,
    ),
    "survivors": (lambda docs: len(simhash.drop_near_duplicates(docs).collect()), 1),
    "passages": (rows_cut, N_ROWS),
    "chat": (turns_formatted, N_ROWS),
    "repair": (duplicate_turns, N_ROWS - 1),
    "mixing": (copies_mixed, N_ROWS),
}


def run_cases(output_dir: Path) -> None:
    """Run all cases. Requires a separate process because event logging can only be enabled at session startup."""
    settings = {
        SLICE_ROWS_SETTING: "20",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(output_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session(
        "local[4]",
        TEST_SETTINGS | TINY_SLICE_SETTINGS | NO_BROADCAST_SETTINGS | settings,
    )
    row = {
        "doc_id": 7,
        "text": f"{prose(1, 50)} {prose(2, 150)} {prose(1, 50)}",
        "lang": "aa",
        "source": "site",
    }
    docs = materialize_table(
        spark.range(N_ROWS, numPartitions=16).select(
            *[lit(row[name]).alias(name) for name in row]
        )
    )
    results = {}
    for name, (run_case, _) in CASES.items():
        spark.sparkContext.setLocalProperty("case", name)
        results[name] = run_case(docs)
    spark.stop()
    (output_dir / "figures.json").write_text(json.dumps(results))


@pytest.fixture(scope="module")
def outcomes(tmp_path_factory) -> dict[str, tuple[int, int]]:
    """Map each case to its result and the maximum number of shuffle records read by a single task."""
    output_dir = tmp_path_factory.mktemp("events")
    subprocess.run(
        [sys.executable, "-m", __name__, output_dir],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=900,
    )
    case_by_stage, max_records_read = {}, Counter()
    for event in map(
        json.loads, next(output_dir.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            case_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "case"
            )
        elif "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            max_records_read |= Counter(
                {case_by_stage[event["Stage ID"]]: records_read}
            )
    results = json.loads((output_dir / "figures.json").read_text())
    return {name: (results[name], max_records_read[name]) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_hot_key_is_distributed_across_tasks(outcomes, name):
    result, max_records_read = outcomes[name]
    assert result == CASES[name][1]
    assert 0 < max_records_read < N_ROWS / 2


if __name__ == "__main__":
    run_cases(Path(sys.argv[1]))
