"""Characters of many texts in one array, kept apart by a boundary sign."""

from __future__ import annotations

import numpy as np

BOUNDARY = 1


def codepoints(texts: list[str | None], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts with ``gap`` boundary signs before each and after the last.

    Also returns where each text starts and ends.
    """
    lowered = [(t or "").lower() for t in texts]
    sign = chr(BOUNDARY) * gap
    codes = np.frombuffer((sign + sign.join(lowered) + sign).encode("utf-32-le", "replace"), np.uint32)
    size = np.array([len(t) for t in lowered], np.int64)
    start = np.cumsum(size + gap) - size
    return codes, start, start + size
