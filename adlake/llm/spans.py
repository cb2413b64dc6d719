"""Hashes of any stretches of bytes, in numpy, and sets of hashes as small bitmaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.shingles import mix

_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0xD6E8FEB86659FD93


def joined(texts: pa.Array, gap: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column as one byte array, each followed by ``gap``,
    and the position where each starts.  Null counts as empty."""
    parts = [t.as_py() or b"" for t in texts.cast(pa.large_binary())]
    sizes = np.array([len(p) + len(gap) for p in parts], np.int64)
    return np.frombuffer(gap.join([*parts, b""]), np.uint8), np.cumsum(sizes) - sizes


class SpanHasher:
    """64-bit hashes of stretches of bytes; equal stretches are equal wherever they lie.

    ``fold`` maps bytes to the ones they count as, for instance capitals to small letters.
    """

    def __init__(self, fold: np.ndarray | None = None) -> None:
        self.values = _VALUES if fold is None else _VALUES[fold]
        self.power = self.inverse = np.zeros(0, np.uint64)

    def hashes(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(text) > len(self.power):
            size = len(text) * 5 // 4
            self.power = np.cumprod(np.full(size, _BASE, np.uint64))
            self.inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.power[:len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[np.minimum(starts, len(text) - 1)])


def bitmap(numbers: DataFrame, column: Column, bits: int) -> np.ndarray:
    """A bitmap with the bit of every number in ``column`` set; numbers are below ``bits``.

    Bits are packed before they come to the driver: at most ``bits`` / 64 rows do.
    """
    words = (numbers.select(column.alias("_bit"))
             .groupBy(F.shiftright("_bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("bits")).toArrow())
    packed = np.zeros(bits // 64, np.int64)
    packed[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return packed.view(np.uint64)


def has_bit(packed: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set."""
    return (packed[numbers >> 6] >> (numbers & 63).astype(np.uint64)) & np.uint64(1) > 0
