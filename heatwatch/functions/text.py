"""Text handling for device payloads and bus records.

The device protocol is one line of integers separated by a comma and exactly
one space. These helpers turn payload text into typed values with the strict
rules of that protocol:

* only the first line of a payload counts (up to the first CR or LF);
* a token is valid only when its whole text is an optional sign followed by
  ASCII digits and the number fits the target integer type;
* bare casts are not enough, because Spark trims whitespace before casting, so
  a regular-expression guard runs first.

All helpers return ``Column`` expressions; none of them run Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between readings in a frame line: a comma and exactly one space.
FRAME_SEPARATOR = ", "

# Whole-text pattern of a decimal integer: optional sign, ASCII digits only.
# \A and \z anchor the full text; "$" would also match before a final newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

def first_line(payload: Column) -> Column:
    """Payload text up to, not including, its first CR or LF; null stays null.

    Two ``substring_index`` cuts (at the first LF, then the first CR) work on
    the UTF-8 bytes directly, without decoding the payload to a Java string.
    """
    return F.substring_index(F.substring_index(payload, "\n", 1), "\r", 1)


def split_tokens(line: Column, separator: str = FRAME_SEPARATOR, limit: int = -1) -> Column:
    """Split a line at each exact separator, keeping empty pieces (also trailing ones).

    With a positive ``limit`` the result has at most ``limit`` pieces, the last
    holding the unsplit rest; the scan stops there.
    """
    return F.split(line, _regex_literal(separator), limit)


def parse_int(text: Column, type_name: str = "int") -> Column:
    """Strict decimal parse: the number when the whole text is valid, else null.

    ``+007`` reads as 7; `` 71``, ``12.5``, ``1e2``, ``0x10``, ``abc``, non-ASCII
    digits and values outside the type's range give null.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8 text, unchanged; null stays null."""
    return data.cast("string")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text column."""
    return text.cast("binary")


def canonical_decimal(number: Column) -> Column:
    """Canonical decimal text of an integer: no plus sign, no leading zeros."""
    return number.cast("string")


def header_value(headers: Column, name: str) -> Column:
    """Value bytes of the first header with the given key; null when absent.

    ``array_position`` finds the first matching key (1-based, 0 when absent)
    among the headers' keys; both steps run in generated code.
    """
    position = F.array_position(headers["key"], F.lit(name))
    return F.get(headers["value"], (position - F.lit(1)).cast("int"))


def header_id(headers: Column, name: str) -> Column:
    """The decimal id carried by the first header with the given key, as BIGINT."""
    return parse_int(utf8_text(header_value(headers, name)), "bigint")


def _regex_literal(text: str) -> str:
    specials = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in text)
