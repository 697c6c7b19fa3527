"""Row-count logging and invalid-input handling shared by all jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Counts = dict[str, int]

log = logging.getLogger("cohortline")


class RejectedRowsError(ValueError):
    """Raised when a strict load finds rows that would otherwise be quarantined. Nothing has been written."""


def log_counts(job: str, **counts: int) -> Counts:
    """Log a job's row counts and return them."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise :class:`RejectedRowsError` if ``rejected_df`` contains any rows."""
    reason_counts = (
        rejected_df.groupBy("target", "reason").agg(F.sum("copies")).collect()
    )
    if reason_counts:
        details = [
            f"{row_count} for {target} ({reason})"
            for target, reason, row_count in sorted(reason_counts)
        ]
        raise RejectedRowsError(f"rows refused: {', '.join(details)}")
