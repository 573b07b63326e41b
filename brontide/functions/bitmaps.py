"""Expressions that encode a file's flashes as a bitmap of 64-bit words, one bit per ``row_idx``.

Grouping by file and word with ``bit_or`` gives an exact distinct flash count. Unlike ``distinct``,
it reduces a file's rows by up to 64x before the shuffle, while still avoiding skew on large files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def flash_word() -> Column:
    """Return the index of the bitmap word containing the row's flash."""
    return shiftright("row_idx", 6)


def flash_bit() -> Column:
    """Return a 64-bit mask with only the bit for the row's flash set."""
    return expr("shiftleft(1L, int(row_idx & 63))")
