"""Logging of data quality findings for input that a job could not process."""

import logging

from pyspark.sql import DataFrame

from quillwake.session import cached

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 10


def log_findings(findings: DataFrame, description: str, details_location: str) -> None:
    """If there are findings, log their count, a sample and the location of the full list."""
    with cached(findings):
        if count := findings.count():
            rows = (row.asDict().items() for row in findings.take(_MAX_LOGGED_EXAMPLES))
            sample = "; ".join(
                " ".join(f"{name}={value}" for name, value in row) for row in rows
            )
            log.warning(
                "%s: %d, such as %s. See %s.",
                description,
                count,
                sample,
                details_location,
            )
