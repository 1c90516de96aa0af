"""Write job reports as small tables and log their first rows."""

import logging

from pyspark.sql import DataFrame

from reviewloom.sources.filesystem import join_path
from reviewloom.sources.tables import replace_table

log = logging.getLogger(__name__)

REPORT_FOLDER = "report"

_LOGGED_ROWS = 20


def publish_report(
    report: DataFrame, output: str, name: str, logged: str = "true"
) -> DataFrame:
    """Overwrite `<output>/report/<name>` with the report and return the stored table.

    Also logs the first rows that match the SQL predicate `logged`.
    """
    folder = join_path(output, REPORT_FOLDER)
    stored_report = replace_table(report, folder, name)
    if log.isEnabledFor(logging.INFO):
        lines = (
            ", ".join(f"{column}={value}" for column, value in row.asDict().items())
            for row in stored_report.where(logged).take(_LOGGED_ROWS)
        )
        log.info("Wrote %s to %s:\n  %s", name, folder, "\n  ".join(lines))
    return stored_report
