"""Fixed-width text formatting for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_SEPARATOR = " | "
TITLE_WIDTH = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_average(x: Column | str) -> Column:
    """Two decimals rounded half-to-even from the exact binary value, no thousands separator.

    ``format_number`` rounds the exact binary value (so 2.675 gives 2.67, as
    ``'%.2f'`` does) but inserts thousands separators, which are removed.
    NaN and infinities are spelled out.
    """
    x = _col(x)
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.regexp_replace(F.format_number(x, 2), ",", ""))
    )


def truncate_title(title: Column | str, width: int = TITLE_WIDTH) -> Column:
    """First ``width`` characters, no ellipsis."""
    return F.substring(_col(title), 1, width)


def pad_cell(value: Column | str, width: int) -> Column:
    """Text padded on the right to at least ``width`` characters, never cut; null is empty."""
    text = F.coalesce(_col(value).cast("string"), F.lit(""))
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def fixed_width_line(cells: Sequence[tuple[Column | str, int | None]]) -> Column:
    """Join cells with ``' | '``; a width of None leaves the cell unpadded."""
    parts = [
        pad_cell(value, width)
        if width
        else F.coalesce(_col(value).cast("string"), F.lit(""))
        for value, width in cells
    ]
    return F.concat_ws(CELL_SEPARATOR, *parts)
