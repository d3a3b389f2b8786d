"""Names of the tables and exports published by the reporting run."""

from linewright.operators.reports import LINE_REPORTS

RAW = "raw_orders"
REJECTED_FILES = "refused_files"
QUALITY = "dq_summary"
VIOLATIONS = "constraint_violations"
CLEAN = "clean_orders"
RECONCILIATION = "business_summary"
REPORTS = (*LINE_REPORTS, RECONCILIATION)
EXPORTED_REPORTS = (QUALITY, *REPORTS)


def export_of(table: str) -> str:
    """Return the name of a table's CSV export."""
    return f"{table}_csv"


EXPORTS = tuple(map(export_of, (CLEAN, *EXPORTED_REPORTS)))
ALL = (RAW, REJECTED_FILES, QUALITY, VIOLATIONS, CLEAN, *REPORTS, *EXPORTS)
