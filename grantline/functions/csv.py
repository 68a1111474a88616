"""Column expressions for parsing CSV text.

Spark's CSV reader requires one schema per read, cannot distinguish too few fields from too many, and
tolerates malformed quoting. Input files here each have their own header and these cases need separate
handling, so lines are split with regular expressions and mapped to their headers at runtime. Every
quantifier is possessive, so matching takes linear time and constant stack space regardless of cell length.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantline.functions.numbers import parse_as
from grantline.functions.reuse import bind_once
from grantline.schema import FIELD_TYPES

# Cell values treated as null. These are the pandas defaults, which publishers' tools follow.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_UNCLOSED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = _UNCLOSED_CELL_PATTERN + '"'


def drop_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (U+FEFF), if any."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return line.isNull() | (F.ltrim(line) == "")


def _line_pattern(separator: str) -> str:
    """Build a regex for a line (group 1) and its terminator. A malformed line has no clear end and consumes the rest."""
    line_end = r"(?:\r?\n|\z)"
    plain_text = r'[^"\r\n]++|\r(?!\n)'
    quoted_cell = (
        rf"(?<![^{separator}\n]){_QUOTED_CELL_PATTERN}(?={separator}|{line_end})"
    )
    quote_within_cell = rf'(?<=[^{separator}\n])"'
    return rf"((?:{plain_text}|{quoted_cell}|{quote_within_cell})*+(?={line_end})|(?s:.++)){line_end}"


def _cell_pattern(separator: str) -> str:
    return rf'(?:{_QUOTED_CELL_PATTERN}|(?!")[^{separator}]*+)'


def split_lines(text: Column, separator: str) -> Column:
    """Split file content into non-blank lines on LF or CRLF outside quoted cells.

    A malformed line and all text after it are returned as the last element.
    """
    lines = F.regexp_extract_all(text, F.lit(rf"\G{_line_pattern(separator)}"), 1)
    return F.filter(lines, lambda line: ~is_blank(line))


def first_line(text: Column, separator: str) -> Column:
    """Return the first non-blank line of a file, or a blank string if there is none."""
    return F.regexp_extract(text, rf"^(?: *+\r?\n)*+{_line_pattern(separator)}", 1)


def ends_in_quotes(line_prefix: Column, separator: str) -> Column:
    """Check whether the text ends inside a quoted cell, where a line break would not terminate the line."""
    return line_prefix.rlike(
        rf"^(?:{_cell_pattern(separator)}{separator})*+{_UNCLOSED_CELL_PATTERN}\z"
    )


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(rf"\G({_cell_pattern(separator)}){separator}"),
        1,
    )

    # Matching stops at malformed quoting, in which case rejoining the cells does not reproduce the line.
    def unquote_if_valid(matched_cells: Column) -> Column:
        return F.when(
            F.concat_ws(separator, matched_cells) == line,
            F.transform(matched_cells, _unquote),
        )

    return F.when(line.contains('"'), bind_once(cells, unquote_if_valid)).otherwise(
        F.split(line, separator)
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def present(cell: Column) -> Column:
    """Return the cell value, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def find_header_positions(field_names: Column, headers: Column) -> Column:
    """Return the 1-based position of the last matching header for each field name, or null if there is no match."""

    def find_positions(reversed_headers: Column) -> Column:
        end = F.size(reversed_headers) + 1
        return F.transform(
            field_names,
            lambda name: F.nullif(
                end - F.array_position(reversed_headers, name), end
            ).cast("int"),
        )

    return bind_once(F.reverse(headers), find_positions)


@cache
def typed_field(name: str, texts: str) -> Column:
    """Parse field ``name`` to its schema type from ``texts``, an array column of raw values in schema order."""
    return parse_as(
        F.col(texts)[list(FIELD_TYPES).index(name)], FIELD_TYPES[name]
    ).alias(name)


def cells_at(cells: Column, positions: Column) -> Column:
    """Select cells by 1-based position, returning null for null tokens and for null or out-of-range positions."""
    return F.transform(
        F.transform(positions, lambda position: F.get(cells, position - 1)), present
    )
