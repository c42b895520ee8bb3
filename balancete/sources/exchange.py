"""CSV and JSON files exchanged with other systems.

Each export goes to a new versioned directory, committed by Spark's ``_SUCCESS`` marker, so a failed write loses no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from balancete.sources import files
from balancete.sources.tables import Table

# Standard CSV: quotes are escaped by doubling them, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each file small.
_ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, export_dir: str) -> str:
    """Export CSV files with a header row and return the export path. Empty strings are written the same as nulls."""
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": _ROWS_PER_CSV_FILE,
    }
    return _write_export(
        df.sparkSession, df.write.format("csv").options(**options), export_dir
    )


def read_csv(
    spark: SparkSession, location: str, table: Table | None = None
) -> DataFrame:
    """Read CSV files or the latest export, casting ``table``'s columns by header name. Other columns stay strings."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", enforceSchema="false")
    raw_df = reader.csv(find_latest_export(spark, location) or location)
    fields = StructType.fromDDL(table.schema).fields if table else []
    return raw_df.withColumns(
        {field.name: col(field.name).try_cast(field.dataType) for field in fields}
    )


def write_json_lines(df: DataFrame, column: str, export_dir: str) -> str:
    """Export a column of JSON documents as JSON Lines and return the export path."""
    return _write_export(
        df.sparkSession, df.select(column).write.format("text"), export_dir
    )


def find_latest_export(spark: SparkSession, export_dir: str) -> str | None:
    """Return the path of the latest committed export, or ``None`` if there is none."""
    exports = (
        f"{export_dir}/{version:06d}"
        for version in sorted(_list_export_versions(spark, export_dir), reverse=True)
    )
    return next(
        (export for export in exports if files.exists(spark, f"{export}/_SUCCESS")),
        None,
    )


def _list_export_versions(spark: SparkSession, export_dir: str) -> list[int]:
    return [
        int(name) for name in files.list_names(spark, export_dir) if name.isdecimal()
    ]


def _write_export(spark: SparkSession, writer: DataFrameWriter, export_dir: str) -> str:
    location = f"{export_dir}/{max(_list_export_versions(spark, export_dir), default=0) + 1:06d}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        location
    )
    return location
