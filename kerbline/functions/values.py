"""Parse strings into typed values with stricter validation than a cast."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from kerbline.functions.columns import is_string_type

# Accepted formats for each type. A plain cast would also accept padded numbers,
# suffixes as in "12d", and dates such as "2023-1" or "2023-01-01 noon".
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]++\z",
    FractionalType: r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if is_string_type(data_type):
        return text
    value = text.try_cast(data_type)
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), value)
    return value


def try_parse_date(text: Column) -> Column:
    """Parse ``text`` as a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return try_parse(text, DateType())


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Return true where ``text`` is not null but :func:`try_parse` returns null."""
    return text.isNotNull() & try_parse(text, data_type).isNull()
