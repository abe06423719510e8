"""CRC-32 of many byte spans at once."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

#: Bytes of a span that are looked up together; longer spans are folded from blocks of this size.
BLOCK = 256
#: Blocks whose bytes are looked up in one go, so that memory stays bounded however long the spans are.
BLOCKS_AT_ONCE = 100_000


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each of the given spans, none of them empty.

    What a byte adds to the checksum depends only on its value and on how far it is from the
    end. So the checksum is the exclusive or of one table entry for each byte, and of a constant
    for the length. The spans are in order and don't overlap.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // BLOCK)
    first = np.r_[0, np.cumsum(blocks)[:-1]]
    from_end = np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum())
    block_ends = np.repeat(ends, blocks) - BLOCK * from_end
    block_starts = np.maximum(block_ends - BLOCK, np.repeat(starts, blocks))
    parts = [_block_values(data, block_starts[i : i + BLOCKS_AT_ONCE], block_ends[i : i + BLOCKS_AT_ONCE]) for i in range(0, len(block_ends), BLOCKS_AT_ONCE)]
    return _folded(np.concatenate(parts), first, blocks) ^ _length_constants(lengths)


def _block_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum())
    distance = np.repeat(offsets + sizes - 1, sizes) - places
    value = data[places + np.repeat(starts - offsets, sizes)]
    return np.bitwise_xor.reduceat(_contributions()[distance * 256 + value], offsets)


def _folded(parts: np.ndarray, first: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """One value for each span, from those of its blocks: the earlier ones moved on by a block each time."""
    out = parts[first]
    active = np.flatnonzero(blocks > 1)
    step = 1
    while len(active):
        out[active] = _moved_by_a_block(out[active]) ^ parts[first[active] + step]
        step += 1
        active = active[blocks[active] > step]
    return out


@lru_cache(maxsize=1)
def _contributions() -> np.ndarray:
    """What byte ``b`` at distance ``d`` from the end adds, at index ``256 * d + b``."""
    plain = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
    rows = [plain]
    for _ in range(BLOCK - 1):
        rows.append(plain[rows[-1] & np.uint32(255)] ^ (rows[-1] >> np.uint32(8)))
    return np.concatenate(rows)


def _moved_by_a_block(crc: np.ndarray) -> np.ndarray:
    """Values of bytes that BLOCK further bytes follow.

    A value acts like four bytes of the text: the lowest as one that BLOCK - 1 others follow.
    """
    table, out = _contributions(), np.zeros_like(crc)
    for k in range(4):
        out ^= table[(BLOCK - 1 - k) * 256 + (crc >> np.uint32(8 * k) & np.uint32(255)).astype(np.int64)]
    return out


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of as many zero bytes."""
    different, which = np.unique(lengths, return_inverse=True)
    return np.array([zlib.crc32(bytes(int(n))) for n in different], np.uint32)[which]
