"""Column expressions used by the matchers and reports."""

from curbline.functions.codes import ALL_COUNTY_CODES, COUNTY_BOROUGH, borough_code, borough_from_file_name
from curbline.functions.house_numbers import bound_digits, house_digits, house_parity, lenient_int
from curbline.functions.text import (
    REPORT_YEARS,
    empty_if_null,
    fold_spaces_upper,
    fold_trim_upper,
    format_line,
    normalize_street,
    quote_field,
    year_prefix,
    year_slot,
    year_suffix,
)
from curbline.functions.trend import COUNT_COLUMNS, count_columns, count_per_slot, format_slope, ols_slope, slope_numerator

__all__ = [
    "ALL_COUNTY_CODES",
    "COUNTY_BOROUGH",
    "COUNT_COLUMNS",
    "REPORT_YEARS",
    "borough_code",
    "borough_from_file_name",
    "bound_digits",
    "count_columns",
    "count_per_slot",
    "empty_if_null",
    "fold_spaces_upper",
    "fold_trim_upper",
    "format_line",
    "format_slope",
    "house_digits",
    "house_parity",
    "lenient_int",
    "normalize_street",
    "ols_slope",
    "quote_field",
    "slope_numerator",
    "year_prefix",
    "year_slot",
    "year_suffix",
]
