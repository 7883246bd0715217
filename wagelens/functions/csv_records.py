"""Column expressions for parsing the scraper's CSV dialect.

Quotes and backslashes are both doubled inside quoted cells, each file has its own header, and a
file may be truncated mid-record. Spark's CSV reader handles none of these, so records are split
with regular expressions. Possessive quantifiers keep matching linear on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType

from wagelens.functions.pay import is_finite, to_int_or_null

_QUOTED_PATTERN = r'"[^"]*+"'
_COMPLETE_RECORD_PATTERN = rf'(?:[^"\n]++|{_QUOTED_PATTERN})*+\n'
_CELL_PATTERN = rf'\G((?:[^",\r\n]++|\r(?!\n)|{_QUOTED_PATTERN})*+)(?:,|\r?\n)'
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_records(text: Column) -> Column:
    """Split file contents into records, keeping line feeds and any truncated final record."""
    return F.regexp_extract_all(text, F.lit(rf"(?s){_COMPLETE_RECORD_PATTERN}|.++"), 0)


def is_complete_record(record: Column) -> Column:
    """Return true if the record ends in a line feed outside quotes."""
    return record.rlike(rf"\A{_COMPLETE_RECORD_PATTERN}")


def split_cells(record: Column) -> Column:
    """Split a complete record into cells without unquoting them."""
    return F.regexp_extract_all(record, F.lit(_CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape doubled quotes and backslashes."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    unescaped = F.replace(
        F.replace(inner, F.lit('""'), F.lit('"')), F.lit("\\\\"), F.lit("\\")
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)


def cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted cell to ``data_type``, returning null if it is empty or invalid."""
    if data_type == StringType():
        return F.nullif(text, F.lit(""))
    if data_type == BooleanType():
        return F.when(text == "True", True).when(text == "False", False)
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return (
        to_int_or_null(number)
        if data_type == IntegerType()
        else F.when(is_finite(number), number)
    )
