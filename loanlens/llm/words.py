"""Words of many texts at once, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks
MIX = np.uint64(0xBF58476D1CE4E5B9)
SHORT = 64  # bytes; the few longer words are hashed one by one


class Words:
    """All words of some texts in UTF-8, one text after the other.

    Words are cut at ASCII white space. ``spelled`` has each with one blank after
    it, ``starts`` where they begin there and where the last one ends, and
    ``sizes`` the number of words of each text.
    """

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        blank = BLANKS[raw]
        after_word = blank & ~np.append(True, blank[:-1])[: len(raw)]
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.sizes = np.diff(np.searchsorted(np.flatnonzero(after_word), bounds))
        self.spelled = np.where(blank, np.uint8(32), raw)[~blank | after_word]
        self.starts = np.append(0, np.flatnonzero(self.spelled == 32) + 1)

    def hashes(self) -> np.ndarray:
        """64 bits for each word, taken from eight of its bytes at a time."""
        starts, sizes = self.starts[:-1], np.diff(self.starts)
        eight = np.ndarray(len(self.spelled) + 1, "<u8", np.append(self.spelled, np.zeros(8, np.uint8)), strides=(1,))
        found, left = np.zeros(len(starts), np.uint64), np.flatnonzero(sizes <= SHORT)
        for done in range(0, SHORT, 8):
            left = left[sizes[left] > done]
            part = eight[starts[left] + done] & FIRST_BYTES[np.minimum(sizes[left] - done, 8)]
            mixed = (found[left] ^ part) * MIX
            found[left] = mixed ^ (mixed >> np.uint64(32))
        for i in np.flatnonzero(sizes > SHORT).tolist():
            found[i] = xxhash.xxh64_intdigest(self.spelled[starts[i] : starts[i] + sizes[i]].tobytes())
        return found

    def spell(self, start: int, end: int) -> str:
        """Consecutive words with a blank around each."""
        return " " + self.spelled[self.starts[start] : self.starts[end]].tobytes().decode()
