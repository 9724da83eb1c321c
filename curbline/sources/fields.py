"""The fields each job reads, picked by position from the wide layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbline.sources.csv import pick_positions

# Positions in the wide ticket layout: issue date, county, house, street.
TICKET_ADDRESS_POSITIONS = {"issue_date": 4, "violation_county": 21, "house_number": 23, "street_name": 24}

# Positions in the complaint layout: date received, product, company.
COMPLAINT_POSITIONS = {"date_received": 0, "product": 1, "company": 7}


def ticket_address_fields(tickets: DataFrame) -> DataFrame:
    """The four ticket fields the trend job reads, unchanged text."""
    return pick_positions(tickets, TICKET_ADDRESS_POSITIONS)


def complaint_fields(complaints: DataFrame) -> DataFrame:
    """Date, product and company of each complaint, unchanged text."""
    return pick_positions(complaints, COMPLAINT_POSITIONS)
