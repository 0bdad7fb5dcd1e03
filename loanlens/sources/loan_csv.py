"""The loan extract as a folder of CSV files in the source file layout.

One header row, comma-separated, the 21 source columns in order, dates as
`yyyy-MM-dd`, NULL as an empty field and text quoted (quotes doubled) where
it holds a comma, quote or line break. White space is written and read as it
is, so values round-trip exactly; doubles are written in their shortest exact
form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import LOAN_CSV, LOAN_FIELDS

NULL_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_loans_csv(loans: DataFrame, path: str) -> None:
    """Write the 21 source columns; a second write to `path` replaces the first."""
    # an empty string is written as a quoted empty field, so it stays apart from NULL
    loans.select(*LOAN_FIELDS).write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_loans_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with the 21-column schema; malformed rows fail the read."""
    return (
        spark.read.schema(LOAN_CSV)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
        # an unquoted empty field becomes this marker and then NULL; a quoted one stays ""
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
