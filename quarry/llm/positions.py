"""Places in UTF-8 text, as bytes and as code points."""

from __future__ import annotations

import numpy as np


class WideCharacters:
    """Where the multibyte characters of joined texts stand, and how many bytes each has beyond one.

    Only these exceptions are kept. Between two of them bytes and code points
    run alike, so a place is converted by one binary search and a subtraction,
    and plain ASCII text needs no index at all.
    """

    def __init__(self, text: np.ndarray):
        self.bytes = np.flatnonzero(text >= 0xC0)
        first = text[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0)))
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        """Code points before each byte; every byte must start a character or end the text."""
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return at + self.excess[np.searchsorted(self.chars, at)]
