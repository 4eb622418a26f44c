"""Read and write the manually maintained suppression list as CSV."""

from pyspark.sql import DataFrame, SparkSession

from signalmill import schemas

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_suppression_list(users: DataFrame, location: str) -> None:
    """Write ``user_id,user_login,reason`` as CSV with a header, into a new folder."""
    df = users.select(*schemas.SUPPRESSED_USERS.names)
    df.write.options(**_CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(location)


def read_suppression_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the suppression list from a CSV file or a folder of CSV files. Empty values become null.

    A mismatched header or non-numeric ID fails the read, because skipping the row would add an
    opted-out user back to the audiences.
    """
    # Spark can auto-detect the line separator, but would then normalize line breaks inside quoted values.
    header = spark.read.text(location, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    reader = spark.read.schema(schemas.SUPPRESSED_USERS).option("lineSep", line_sep)
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(location)
