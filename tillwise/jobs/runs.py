"""Run metadata, job results, and the checkpoint journal used to resume interrupted runs."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.sources import files
from tillwise.sources.tables import write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Batch ids derive from the run id, so appends are idempotent on retry."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @property
    def timestamp(self) -> Column:
        """The run's UTC start time as a literal, identical on every row it writes."""
        return timestamp_ntz_literal(self.started_at)

    def batch(self, step: str) -> str:
        """Return the id of the batch that ``step`` appends to a log in this run."""
        return f"{self.run_id}.{step}"

    def stamp(self, rows: DataFrame, model_version: str) -> DataFrame:
        """Add the audit columns ``model_version``, ``run_id`` and ``created_at``."""
        return rows.withColumns(
            {
                "model_version": lit(model_version),
                "run_id": lit(self.run_id),
                "created_at": self.timestamp,
            }
        )


@dataclass(frozen=True)
class JobResult:
    """A job's output DataFrame and its summary metrics."""

    rows: DataFrame
    report: dict[str, Any]


Steps = Mapping[str, Callable[[], JobResult]]


def build_named_steps(*jobs: partial) -> Steps:
    """Return the partially applied jobs keyed by function name."""
    return {job.func.__name__: job for job in jobs}


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the output rows."""
    _log.info("%s: %s", job_name, report)
    return JobResult(rows, report)


def write_job_output(
    job_name: str, rows: DataFrame, path: str, **metrics: Column
) -> JobResult:
    """Overwrite a job's Parquet output, and report the row count and any additional aggregate ``metrics``."""
    written_df = write_table(rows, path)
    stats_df = written_df.agg(
        *[
            expr.alias(name)
            for name, expr in {"row_count": count("*"), **metrics}.items()
        ]
    )
    return finish_job(job_name, written_df, **stats_df.first().asDict())


def write_lines_by_outcome(job_name: str, lines: DataFrame, path: str) -> JobResult:
    """Write validated lines to the ``outcome=accepted`` and ``outcome=quarantine`` partitions in a single pass.

    Only rejected lines keep their ``raw_line``. The report counts the lines by outcome and by ``line_status``.
    """
    outcome = F.expr("if(line_status = 'ok', 'accepted', 'quarantine')")
    lines = lines.withColumns(
        {
            "raw_line": F.expr("if(line_status = 'ok', NULL, raw_line)"),
            "outcome": outcome,
        }
    )
    lines.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="outcome"
    )
    written_df = lines.sparkSession.read.schema(lines.schema).parquet(path)
    counts = dict(written_df.groupBy("line_status").count().collect())
    total = sum(counts.values())
    accepted = counts.get("ok", 0)
    return finish_job(
        job_name,
        written_df,
        delivered=total,
        accepted=accepted,
        rejected=total - accepted,
        **counts,
    )


class StepFailed(RuntimeError):
    """Raised when a step fails. Subsequent steps are not started."""

    def __init__(self, run_id: str, step: str, cause: Exception):
        super().__init__(f"Run {run_id} failed in step {step}: {cause}")
        self.step = step


class RunJournal:
    """Checkpoints a run's start time and completed steps. Passing an existing run id resumes that run."""

    def __init__(self, spark: SparkSession, runs_path: str, run_id: str | None = None):
        new_run = Run(run_id) if run_id else Run()
        self._spark = spark
        self._folder = f"{runs_path}/{files.validate_path_segment(new_run.run_id)}"
        start_record = self._once(
            "start", lambda: {"started_at": new_run.started_at.isoformat()}
        )
        self.run = Run(
            new_run.run_id, datetime.fromisoformat(start_record["started_at"])
        )
        _log.info("run %s, first started at %s", self.run.run_id, self.run.started_at)

    def execute(self, steps: Steps) -> dict[str, dict[str, Any]]:
        """Run the pending steps in order, stopping at the first failure, and return the reports of all steps.

        A step interrupted before its checkpoint is written runs again, so its writes must be idempotent.
        """
        reports = {}
        for name, step in steps.items():
            try:
                reports[name] = self._once(
                    f"steps/{name}", lambda step=step: step().report
                )
            except Exception as error:
                raise StepFailed(self.run.run_id, name, error) from error
        return reports

    def _once(
        self, name: str, compute_record: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        path = f"{self._folder}/{name}.json"
        if files.exists(self._spark, path):
            return files.read_json_record(self._spark, path)
        record = compute_record()
        files.publish_json_record(self._spark, path, record)
        return record
