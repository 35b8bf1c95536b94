"""Control totals collected during a write, which must reconcile before the table is published."""

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from basketworks.sinks.folders import VERSION_COLUMN, Folder, VersionedFolder, publish

log = logging.getLogger(__name__)

TOTALS_FILE = "_TOTALS"


class RowCountMismatchError(RuntimeError):
    """Raised when rows were dropped or duplicated between the read and the write."""


class ControlTotals(NamedTuple):
    """Row counts for one source in a single run."""

    source: str
    n_read: int
    n_accepted: int
    n_rejected: int


class RowCountAudit:
    """Observes a source's row counts at two points in the write plan, avoiding a separate Spark job.

    Use the `rows` attribute exactly once in the plan, and call `judged` on the result after the last shuffle.
    """

    def __init__(self, source: str, rows: DataFrame):
        self.source, self._input = source, rows
        self._read = Observation()
        self._judged = Observation()
        self.rows = rows.observe(self._read, count("*").alias("n_read"))

    def judged(self, rows: DataFrame, is_accepted: Column) -> DataFrame:
        """Observe accepted and rejected counts on `rows`. A null `is_accepted` counts as neither and fails the run."""
        metrics = count_if(is_accepted).alias("n_accepted"), count_if(
            ~is_accepted
        ).alias("n_rejected")
        return rows.observe(self._judged, *metrics)

    def totals(self) -> ControlTotals:
        """Return the completed write's row counts. Raise unless the read count equals accepted plus rejected."""
        counts = (
            {"n_read": 0, "n_accepted": 0, "n_rejected": 0}
            | _get_observed_metrics(self._read)
            | _get_observed_metrics(self._judged)
        )
        n_processed = counts["n_accepted"] + counts["n_rejected"]
        if counts["n_read"] != n_processed:
            # Tasks upstream of a shuffle double-count their rows when rerun after executor loss.
            log.warning(
                "%s: the counts %s do not add up; counting the input again",
                self.source,
                counts,
            )
            counts["n_read"] = self._input.count()
        if counts["n_read"] != n_processed:
            raise RowCountMismatchError(f"{self.source}: {counts}")
        return ControlTotals(self.source, **counts)


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError:
        # Spark prunes empty stages from the plan at runtime, along with their observed metrics.
        return {}


def publish_audited(
    rows: DataFrame,
    path: str,
    audits: Sequence[RowCountAudit],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish `rows` with the control totals from `audits`. On a mismatch, the previous version stays current."""

    def write_totals(version_folder: Folder) -> None:
        totals = [audit.totals() for audit in audits]
        version_folder.write_lines(
            TOTALS_FILE,
            [json.dumps(source_totals._asdict()) for source_totals in totals],
        )
        for source_totals in totals:
            log.info("%s: %d read, %d accepted, %d rejected", *source_totals)

    return publish(rows, path, partition_by, check=write_totals)


def read_control_totals(
    spark: SparkSession, path: str
) -> dict[int, list[ControlTotals]]:
    """Read the control totals for every completed run of an audited table, keyed by version."""
    folder = VersionedFolder(spark, path)
    totals_paths = {
        version: f"{VERSION_COLUMN}={version}/{TOTALS_FILE}"
        for version in folder.versions()
    }
    return {
        version: [
            ControlTotals(**json.loads(line)) for line in folder.read_lines(totals_path)
        ]
        for version, totals_path in totals_paths.items()
        if folder.has(totals_path)
    }
