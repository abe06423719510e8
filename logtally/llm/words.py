"""The words of many texts at once, for operators that compare texts by words alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.batches import text_bytes

#: ASCII letters as a-z, digits and bytes of other characters as they are, and all else as spaces.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts as one byte array, where each begins and ends, and its text's place.

    A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. One
    space follows each word, so that a run of words is one run of bytes, whatever stood
    between them. NULL has no words.
    """
    wide = lambda text: pa.scalar(text, pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), wide(""), wide(" ")))
    data = WORD_BYTES[data]
    inside = data != 32
    after = np.r_[False, inside[:-1]]
    text_of = np.searchsorted(offsets, np.flatnonzero(inside & ~after), "right") - 1
    data = data[inside | after]
    ends = np.flatnonzero(data == 32)
    return data, np.r_[0, ends[:-1] + 1][: len(ends)], ends, text_of
