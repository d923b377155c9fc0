"""The result type returned by every job."""

import logging
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from terrace.errors import CheckFailedError

logger = logging.getLogger("terrace")

# Number of rows to display when previewing a result.
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Outcome:
    """The result of a completed job.

    Attributes:
        rows: The job's output, read back from storage.
        counts: Job metrics, such as input and output row counts.
        passed: False if a check failed. The job's output is still written in that case.
    """

    job: str
    rows: DataFrame
    counts: dict[str, int | float | None] = field(default_factory=dict)
    passed: bool = True

    def enforce(self) -> Self:
        """Raise ``CheckFailedError`` unless the job passed."""
        if not self.passed:
            raise CheckFailedError(f"{self.job} failed: {self.counts}")
        return self


def finish(
    job: str, df: DataFrame, *, passed: bool = True, **counts: float | None
) -> Outcome:
    """Log a job's status and metrics and return its ``Outcome``."""
    metrics_summary = ", ".join(f"{name}={count}" for name, count in counts.items())
    logger.info("%s %s. %s", job, "finished" if passed else "FAILED", metrics_summary)
    return Outcome(job, df, counts, passed)
