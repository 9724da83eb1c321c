"""Table loaders, scans, parsers and sinks."""

from curbline.sources.csv import pick_positions, project_columns, read_csv_text_columns, scan_lines
from curbline.sources.delivered import read_centerline, read_narrow_tickets
from curbline.sources.fields import complaint_fields, ticket_address_fields
from curbline.sources.segment_list import parse_segment_list
from curbline.sources.sinks import write_csv, write_lines
from curbline.sources.street_index import parse_street_index, read_street_index_lines
from curbline.sources.tables import (
    CENTERLINE,
    COMPLAINTS,
    SEGMENT_LIST,
    STREET_INDEX,
    TICKETS,
    read_complaints,
    read_table,
    read_tickets,
    table_path,
    text_schema,
)

__all__ = [
    "CENTERLINE",
    "COMPLAINTS",
    "SEGMENT_LIST",
    "STREET_INDEX",
    "TICKETS",
    "complaint_fields",
    "parse_segment_list",
    "parse_street_index",
    "pick_positions",
    "project_columns",
    "read_centerline",
    "read_complaints",
    "read_csv_text_columns",
    "read_narrow_tickets",
    "read_street_index_lines",
    "read_table",
    "read_tickets",
    "scan_lines",
    "table_path",
    "text_schema",
    "ticket_address_fields",
    "write_csv",
    "write_lines",
]
