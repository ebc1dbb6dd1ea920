"""Strict string parsers. Values that do not exactly match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, try_validate_utf8, when
from pyspark.sql.types import DecimalType


def decode_utf8(content: Column) -> Column:
    """Decode a binary value as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(content.cast("string"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_or_us_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or MM/dd/yyyy format."""
    return parse_iso_date(
        regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    )


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse an unsigned number that fits `decimal_type` and has either exactly `scale` decimal places or none."""
    pattern = rf"\A\d{{1,{decimal_type.precision - decimal_type.scale}}}(?:\.\d{{{decimal_type.scale}}})?\z"
    return when(text.rlike(pattern), text.try_cast(decimal_type))


def parse_amount(text: Column) -> Column:
    """Parse a currency amount with cents, such as `-$1,234.50`, as decimal(10,2)."""
    stripped = translate(text, "$,", "")
    return when(
        stripped.rlike(r"\A-?\d{1,8}\.\d\d\z"), stripped.try_cast("decimal(10,2)")
    )
