"""CSV parsing expressions for input whose header can vary from row to row.

Spark's CSV reader requires a single header per scan and silently repairs malformed quoting. These
expressions avoid both limitations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_CELL = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"
_OPENS_QUOTED_CELL = rf'\A(?:(?:{_CELL}),)*+"(?:[^"]++|"")*+\z'
_CLOSES_QUOTED_CELL = rf'\A(?:[^"]++|"")*+"(?:,(?:{_CELL}))*+\z'


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into cells, preserving quotes. Return null if a quote is unclosed or misplaced."""
    line = as_column(line)
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), quoted_cells
    )


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a CSV cell. Return null for an empty cell."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~cell.isin("", '""'), F.when(cell.startswith('"'), unquoted).otherwise(cell)
    )


def has_multiline_cells(line: ColumnOrName) -> Column:
    """Return an aggregate expression that detects multiline quoted cells in a file's lines.

    It is true if some lines leave a quoted cell open and as many lines close one. This excludes
    truncated lines, which open a cell that is never closed.
    """
    line = as_column(line)
    is_unbalanced = line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)
    opening, closing = (
        F.count_if(is_unbalanced & line.rlike(p))
        for p in (_OPENS_QUOTED_CELL, _CLOSES_QUOTED_CELL)
    )
    unbalanced_count = F.count_if(is_unbalanced)
    return (
        (unbalanced_count > 0)
        & (unbalanced_count % 2 == 0)
        & (2 * F.least(opening, closing) >= unbalanced_count)
    )
