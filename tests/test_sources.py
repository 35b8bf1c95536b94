from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketworks.jobs.landing import load_listing
from basketworks.sinks.tables import KeyConstraintError
from basketworks.sources import schemas
from basketworks.sources.listing import write_listing_export
from basketworks.sources.tables import MarketData
from basketworks.workspace import get_shared_dir
from tests.builders import make_arrow_table, day, make_df, listed
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"theme": ["a"], "code": [5930]}, "code should be string but is bigint"),
        ({"theme": ["a"]}, "but is missing"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "members.parquet")
    with pytest.raises(schemas.SchemaMismatchError, match=message):
        MarketData(spark, str(tmp_path)).members.count()


def test_extra_listing_columns_are_preserved(spark, tmp_path):
    table = make_arrow_table([listed("000001")], schemas.LISTING).append_column(
        "region", pa.array(["north"])
    )
    pq.write_table(table, tmp_path / "listing.parquet")
    assert MarketData(spark, str(tmp_path)).listing.first()["region"] == "north"


def test_listing_round_trips_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quoted", text',
        '"',
        '""',
        "a\nb",
        "a\r\nb\r",
        "\n\n",
    ]
    texts += ["\\", '\\"', "\\N", "#1", "\ufeff가", "\0"]
    rows = [
        (f"{i:06d}", text, text, "s", "g", "20211124", text)
        for i, text in enumerate([*texts, " padded ", None])
    ]
    rows += [(code, None, None, None, None, "20211124", None) for code in texts[1:]]
    write_listing_export(make_df(spark, schemas.LISTING, rows), f"{tmp_path}/export")
    expected = [
        (*row[:5], row[6], day("2021-11-24"), row[1] == " padded ") for row in rows
    ]
    assert_rows(load_listing(spark, f"{tmp_path}/export"), expected)


@pytest.mark.parametrize("second_code", ["000001", None])
def test_load_listing_rejects_duplicate_or_null_code(spark, tmp_path, second_code):
    write_listing_export(
        make_df(spark, schemas.LISTING, [listed("000001"), listed(second_code)]),
        f"{tmp_path}/export",
    )
    with pytest.raises(KeyConstraintError):
        load_listing(spark, f"{tmp_path}/export")


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a SparkSession running on YARN."""
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
