"""The bytes behind the entries of tokenizer vocabularies, and the tokens of texts whose pieces are tokenized once each."""

from __future__ import annotations

import numpy as np


def byte_level_table() -> dict[int, int]:
    """Byte-level vocabularies write each byte as one visible character; this maps the characters back, for `str.translate`.

    Printable Latin-1 bytes stand for themselves, the others follow from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {256 + i: b for i, b in enumerate(hidden)}


def entry_bytes(entry: str, table: dict[int, int]) -> bytes:
    """The bytes that a byte-level entry stands for."""
    return entry.translate(table).encode("latin-1")


def joined_runs(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """`values` holds runs of `sizes` one after the other; returns the runs that `codes` names, joined."""
    chosen, starts = sizes[codes], np.cumsum(sizes) - sizes
    return values[np.arange(chosen.sum()) + np.repeat(starts[codes] - np.cumsum(chosen) + chosen, chosen)]
