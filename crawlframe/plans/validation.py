"""Data quality and schema validation jobs for curated datasets."""

import json

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.quality import (
    PREVIEW_COLUMNS,
    column_completeness,
    validation_report,
)
from crawlframe.runtime import create_local_df
from crawlframe.sources import files
from crawlframe.sources.datasets import read_curated
from crawlframe.sources.footers import StoredColumns, read_stored_columns

_HEADINGS = {
    "total": "Rows",
    "status": "Most frequent statuses",
    "lang": "Most frequent languages",
}


def validate_curated(spark: SparkSession, curated: str, sample: int = 5) -> DataFrame:
    """Print the row count, the ten most frequent statuses and languages, and ``sample`` example rows.

    Returns the counts as a DataFrame of at most 21 rows.
    """
    pages = read_curated(spark, curated)
    report = validation_report(pages)
    report_rows = sorted(report.collect(), key=lambda row: row.rank)
    for section, heading in _HEADINGS.items():
        print(heading)
        for row in report_rows:
            if row.section == section:
                print(
                    f"{row.pages:>16,}  {'' if section == 'total' else row.value}".rstrip()
                )
    pages.select(*PREVIEW_COLUMNS).limit(sample).show(sample, truncate=80)
    return create_local_df(spark, report_rows, report.schema)


def snapshot_schema(spark: SparkSession, curated: str, snapshot: str) -> DataFrame:
    """Write each curated column's type and completeness to a new JSON file and return them.

    Columns absent from every file are omitted. Raises ``ValueError`` if the files have inconsistent
    schemas or their column types differ from the curated schema.
    """
    stored_columns, pages = read_stored_columns(spark, curated), read_curated(
        spark, curated
    )
    pages = pages.select(
        [
            name
            for name in pages.columns
            if name in stored_columns.types or not stored_columns.files
        ]
    )
    _require_columns(curated, stored_columns, dict(pages.dtypes))
    completeness = column_completeness(pages)
    column_stats = completeness.collect()
    files.write_new_text(
        spark,
        snapshot,
        json.dumps({"columns": [row.asDict() for row in column_stats]}, indent=2),
    )
    return create_local_df(spark, column_stats, completeness.schema)


def check_schema(spark: SparkSession, curated: str, snapshot: str) -> None:
    """Raise a ``ValueError`` listing every snapshot column that is missing or has a different type in any file."""
    columns = json.loads(files.read_text(spark, snapshot))["columns"]
    expected_types = {column["column_name"]: column["data_type"] for column in columns}
    _require_columns(curated, read_stored_columns(spark, curated), expected_types)


def _require_columns(
    curated: str, stored_columns: StoredColumns, expected_types: dict[str, str]
) -> None:
    errors = []
    for name, dtype in expected_types.items():
        type_counts = stored_columns.types.get(name, {})
        if num_missing := stored_columns.files - sum(type_counts.values()):
            errors.append(
                f"{name} is missing"
                + (
                    f" from {num_missing} of {stored_columns.files} files"
                    if type_counts
                    else ""
                )
            )
        errors += [
            f"{name} has changed from {dtype} to {actual}"
            for actual in sorted(type_counts.keys() - {dtype})
        ]
    if errors:
        raise ValueError(f"{curated} departs from its schema: {'; '.join(errors)}")
