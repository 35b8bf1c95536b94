"""`python -m basketworks.llm COMMAND`: run one operator on its input table in a data directory and publish the result."""

import argparse
import inspect
from collections.abc import Sequence

from basketworks.llm import queries
from basketworks.session import build_session
from basketworks.sinks.folders import publish

COMMANDS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.document_token_counts,
    queries.packed_documents,
    queries.training_sequences,
    queries.chat_texts,
    queries.chat_round_trip,
    queries.repaired_conversations,
    queries.repaired_turns,
    queries.repaired_chat_texts,
    queries.framed_documents,
    queries.infilling_texts,
    queries.infilling_round_trip,
    queries.mixed_documents,
    queries.mixed_sources,
    queries.words_taken,
    queries.nearest_embeddings,
)
# Type and help text for each command-specific parameter.
OPTIONS = {
    "tokenizer_dir": (str, "folder of vocabulary files; TOKENIZER_DIR if left out"),
    "limit": (int, "token budget of a document (default: %(default)s)"),
    "query_every": (
        int,
        "search for the vectors whose id is a multiple of this (default: %(default)s)",
    ),
    "seed": (
        int,
        "seed of the draws; use another for each epoch (default: %(default)s)",
    ),
    "frames_dir": (
        str,
        "where framed_documents was published; the documents themselves are then not read",
    ),
    "recipe": (
        str,
        "JSON file with the weights by source, and optionally a budget, a repeat limit and a vocabulary",
    ),
    "k": (int, "neighbors per query (default: %(default)s)"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketworks.llm",
        description="Training data for language models on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for func in COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds each input table as NAME.parquet",
        )
        subparser.add_argument(
            "--save-to",
            required=True,
            help="publish the result as a new version at this path",
        )
        for name, parameter in inspect.signature(func).parameters.items():
            if name in OPTIONS:
                arg_type, help_text = OPTIONS[name]
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                    help=help_text,
                )
        subparser.set_defaults(function=func)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Readers see the previous result until the new one is fully written."""
    options = vars(build_parser().parse_args(argv))
    func = options.pop("function")
    output_path = options.pop("save_to")
    publish(func(build_session(), **options), output_path)
