"""Column functions of the click lake."""

from adlake.functions.payload import (
    click_date,
    click_json,
    click_revenue,
    click_timestamp,
    iso_utc_text,
    parse_click,
    utf8_text,
)

__all__ = [
    "click_date",
    "click_json",
    "click_revenue",
    "click_timestamp",
    "iso_utc_text",
    "parse_click",
    "utf8_text",
]
