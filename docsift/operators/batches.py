"""Bounding what a Python task holds at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa

#: Documents that are worked on at once. What is made from a text takes many times its memory.
PIECE_ROWS = 256


def in_pieces(batches: Iterable[pd.Series | pa.Array]) -> Iterator[pd.Series | pa.Array]:
    """The same values in the same order, at most ``PIECE_ROWS`` at a time.

    Pieces of Arrow arrays are views: only the values of one piece become Python objects at once.
    """
    for batch in batches:
        for at in range(0, len(batch), PIECE_ROWS):
            yield batch[at:at + PIECE_ROWS]
