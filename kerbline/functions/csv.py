"""CSV parsing for input that Spark's reader cannot handle: an unknown column count or header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. Group 1 captures quoted content, group 2 any other field.
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|((?:"[^"]*+"|[^,"]++|")*+))'
_FIRST_NON_BLANK_LINE = r"\A(?: *+\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def is_non_blank(line: Column) -> Column:
    """Return false for empty or space-only lines, which are neither headers nor records."""
    return F.ltrim(line) != ""


def header_line(text: Column) -> Column:
    """Return the first non-blank line of a file's contents, or null if there is none."""
    line = F.regexp_extract(text, _FIRST_NON_BLANK_LINE, 1)
    return F.when(is_non_blank(line), line)


def lines_after_header(text: Column) -> Column:
    """Return all lines after the header in a file's contents, including blank lines."""
    return F.split(F.regexp_replace(text, _FIRST_NON_BLANK_LINE, ""), r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line on commas that are outside double quotes.

    Enclosing quotes are stripped and doubled quotes are unescaped.
    """
    # Fields cannot contain a newline, so it is a safe replacement for each delimiting comma.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _COMMA_AND_FIELD, "\n$1$2")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def field_at(fields: Column, index: Column | int) -> Column:
    """Get a field from :func:`split_fields` by zero-based ``index``; null if empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def sanitize_column_name(name: Column) -> Column:
    """Replace spaces in a header name with underscores."""
    return F.translate(name, " ", "_")
