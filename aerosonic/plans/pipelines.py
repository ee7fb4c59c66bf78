"""The three workflow jobs: extract overflights, seed placeholders, reconcile annotations.

Each job reads its inputs, writes its tables and the per-station exchange files
that the annotation tool uses to a new folder that the caller names, and returns
the tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.operators import annotations as ann
from aerosonic.operators.overflights import extract_overflights
from aerosonic.operators.quality import validate_inputs
from aerosonic.session import write_table
from aerosonic.sources import exchange

log = logging.getLogger(__name__)


def run_extraction(
    fixes: DataFrame,
    stations: DataFrame,
    lines: DataFrame,
    out_root: str,
    radius: float = 5000.0,
) -> dict[str, DataFrame]:
    """Validate the inputs, extract overflights and write one overflight file per station.

    The input checks are reported (and logged when any row fails) but do not
    stop the job: failing fixes and stations are left out by the extraction.
    """
    report = write_table(validate_inputs(fixes, lines, stations), out_root, "input_checks")
    failing = report.where(F.col("failing_rows") > 0).collect()
    for r in failing:
        log.warning("%s: %d rows fail %s", r.input, r.failing_rows, r.check)
    overflights = write_table(extract_overflights(fixes, stations, radius), out_root, "overflights")
    files = exchange.write_overflights(overflights, f"{out_root.rstrip('/')}/overflight_files")
    return {"overflights": overflights, "input_checks": report, "files": files}


def require_event_column(log_table: DataFrame) -> None:
    """Reject an event table that has no event number column."""
    if "event_id" not in log_table.columns:
        raise ValueError(f"event table has no event number column (event_id): {log_table.columns}")


def run_seeding(
    log_table: DataFrame,
    recordings: DataFrame,
    out_root: str,
    unit: str = exchange.DEFAULT_UNIT,
) -> dict[str, DataFrame]:
    """Placeholders for recorded hours, written as one annotation file per station.

    Also reports, per station, how many events fell in a recorded hour.
    """
    require_event_column(log_table)
    log_table = ann.as_event_log(log_table)
    events = ann.overflight_events(log_table)
    placeholders = ann.to_placeholders(ann.with_recording(events, recordings))
    placeholders = write_table(placeholders, out_root, "placeholders")
    coverage = write_table(ann.coverage_report(events, recordings), out_root, "coverage")
    files = exchange.write_annotations(placeholders, f"{out_root.rstrip('/')}/srcid_files", unit)
    return {"placeholders": placeholders, "coverage": coverage, "files": files}


def run_reconciliation(
    annotations: DataFrame,
    log_table: DataFrame,
    out_root: str,
    unit: str = exchange.DEFAULT_UNIT,
) -> dict[str, DataFrame]:
    """Join finished annotations to the saved overflights and write one file per station.

    Reports matching and non-matching manual rows per station and lists the
    rejected manual rows (those whose number matches no placeholder).
    """
    require_event_column(log_table)
    log_table = ann.as_event_log(log_table)
    checked = ann.valid_annotations(ann.decode_source_ids(annotations))
    checked = write_table(checked, out_root, "checked_annotations")
    rejects = write_table(checked.where(~F.col("valid")).drop("valid"), out_root, "rejected_annotations")
    report = write_table(ann.matching_counts(checked), out_root, "reconciliation_report")
    reconciled = write_table(ann.with_overflights(checked, log_table), out_root, "annotated")
    files = exchange.write_annotated(reconciled, f"{out_root.rstrip('/')}/annotated_files", unit)
    return {"annotated": reconciled, "report": report, "rejects": rejects, "files": files}
