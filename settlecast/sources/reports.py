"""Reports: small human-readable tables that are logged and written as CSV with a header."""

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from settlecast.concurrency import map_concurrently
from settlecast.sources.small import collect_if_small, create_df_from_rows
from settlecast.sources.storage import child, require_safe_to_overwrite

log = logging.getLogger(__name__)

MAX_SINGLE_FILE_ROWS = 50_000
MAX_LOGGED_ROWS = 60


@dataclass(frozen=True)
class ReportWriter:
    """Writer for a job's reports. If ``folder`` is None, reports are only logged."""

    folder: str | None = None

    def publish(self, name: str, report: DataFrame) -> DataFrame:
        """Log a report, write it as one CSV file in row order, and return the materialised result.

        A report too large to collect is written in parallel and returned as is.
        """
        rows = collect_if_small(report, MAX_SINGLE_FILE_ROWS)
        if rows is None:
            log.info("%s is too long to show", name)
            self.write(name, report)
            return report
        pandas_df = pd.DataFrame(rows, columns=report.columns)
        log.info(
            "%s\n%s", name, pandas_df.to_string(index=False, max_rows=MAX_LOGGED_ROWS)
        )
        result_df = create_df_from_rows(report.sparkSession, rows, report.schema)
        self.write(name, result_df.coalesce(1))
        return result_df

    def publish_all(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Publish independent reports concurrently, using each keyword as the report name."""
        spark = next(iter(reports.values())).sparkSession
        results = map_concurrently(
            spark, lambda item: self.publish(*item), reports.items()
        )
        return dict(zip(reports, results))

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table of any size, such as the points of a curve, as CSV without logging it."""
        if self.folder is not None:
            path = child(self.folder, name)
            require_safe_to_overwrite(df.sparkSession, path)
            df.write.csv(path, mode="overwrite", header=True, escape='"')
