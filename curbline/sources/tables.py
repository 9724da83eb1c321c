"""Loading the five input tables.

Each table can be read from Parquet (the default) or from the raw CSV/text
files it was delivered as.  Every loader returns a plain DataFrame, so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.sources.csv import read_csv_text_columns

TICKETS = "parking_tickets"
CENTERLINE = "centerline"
STREET_INDEX = "street_index"
SEGMENT_LIST = "segment_list"
COMPLAINTS = "consumer_complaints"


def _schema(numeric: dict[str, str], names: str) -> str:
    cols = names.split()
    return ", ".join(f"{c} {numeric.get(c, 'string')}" for c in cols)


# Declared schemas of the stored tables: reading them needs no footer
# inspection, and every field keeps the text it arrived with.
SCHEMAS = {
    TICKETS: _schema(
        {"summons_number": "bigint", "loaded_at": "timestamp"},
        "summons_number plate_id registration_state plate_type issue_date violation_code vehicle_body_type "
        "vehicle_make issuing_agency street_code1 street_code2 street_code3 vehicle_expiration_date "
        "violation_location violation_precinct issuer_precinct issuer_code issuer_command issuer_squad "
        "violation_time time_first_observed violation_county violation_in_front_of_or_opposite house_number "
        "street_name intersecting_street date_first_observed law_section sub_division vehicle_color "
        "vehicle_year feet_from_curb violation_description loaded_at",
    ),
    CENTERLINE: _schema(
        {"physical_id": "bigint", "shape_leng": "double", "line_no": "bigint"},
        "physical_id full_stree st_name l_low_hn l_high_hn r_low_hn r_high_hn borocode l_zip shape_leng line_no",
    ),
    STREET_INDEX: _schema({"line_no": "bigint"}, "file_name line_no line"),
    SEGMENT_LIST: _schema({}, "line"),
    COMPLAINTS: _schema(
        {"complaint_id": "bigint"},
        "date_received product sub_product issue sub_issue consumer_complaint_narrative company_public_response "
        "company state zip_code tags consumer_consent_provided submitted_via date_sent_to_company "
        "company_response_to_consumer timely_response consumer_disputed complaint_id",
    ),
}


def text_schema(name: str) -> str:
    """The declared columns of table ``name``, all as text (raw CSV delivery)."""
    return ", ".join(f"{c.split()[0]} string" for c in SCHEMAS[name].split(", "))


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_tickets(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Parking tickets in the wide layout.

    ``fmt='csv'`` reads a folder of CSV files that each start with a header
    line; every file's header is dropped and all columns stay text.  The
    files are read splittably (no multi-line records), so a large folder
    fans out over many tasks.  ``columns`` names the CSV columns in order;
    without it Spark's positional names ``_c0 ..`` are used.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_text_columns(spark, path, columns=columns, multi_line=False)
    raise ValueError(f"unknown ticket format {fmt!r}")


def read_complaints(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Consumer complaints.

    ``fmt='csv'`` reads a CSV file with a header whose quoted fields may hold
    commas, doubled quotes and line breaks (narratives), so records are
    parsed across lines.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_text_columns(spark, path, columns=columns, multi_line=True)
    raise ValueError(f"unknown complaint format {fmt!r}")
