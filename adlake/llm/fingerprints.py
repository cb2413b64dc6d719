"""Fingerprints of documents that tell what changed between two versions.

A text is cut into paragraphs, and long ones after words that their own content picks, so
an edit changes only the pieces it touches.  Each piece's digest goes into three cells of
an invertible Bloom lookup table: a cell holds a count, the XOR of its digests and the XOR
of their checksums.  Subtracting two tables leaves the pieces that only one version has.
A cell left with one piece gives that piece away; taking it out of its other cells frees
more, until the tables are empty.  If some cells stay tangled, too much has changed for
the table, and larger ones are tried.  A document's fingerprint is its smallest table.

A piece that a text repeats counts each time.  Null counts as empty; two empty texts are
alike.  All texts of a batch are treated together in numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adlake.llm.rows import slices
from adlake.llm.shingles import mix
from adlake.llm.spans import SpanHasher, joined

CELLS = 12  # of a fingerprint: room for about eight changed pieces
GROWTH = 4
WORDS = 4   # words in a piece of a long paragraph, on average
_CHECK = np.uint64(0xA24BAED4963EE407)
_SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
Pieces = tuple[np.ndarray, np.ndarray]  # the texts that pieces belong to, and their digests


def pieces(hasher: SpanHasher, texts: pa.Array) -> Pieces:
    """Digests of all texts' pieces; a piece that its text repeats has another one each time."""
    data, starts = joined(texts, b"\n")
    gaps = np.append(starts[1:], len(data)) - 1
    word_ends = np.flatnonzero(_SPACE[data[1:]] & ~_SPACE[data[:-1]]) + 1
    space = np.flatnonzero(_SPACE[data])
    before = np.searchsorted(space, word_ends - 1) - 1  # the last space before the word
    word_starts = np.where(before >= 0, space[before] + 1, 0)
    picked = hasher.hashes(data, word_starts, word_ends) % np.uint64(WORDS) == 0
    breaks = np.flatnonzero(data == 10) + 1
    cuts = np.unique(np.concatenate([starts, word_ends[picked], breaks[breaks < len(data)], gaps]))
    ends = np.append(cuts[1:], len(data))
    owner = np.searchsorted(starts, cuts, "right") - 1
    real = cuts < gaps[owner]
    owner, digests = owner[real], hasher.hashes(data, cuts[real], ends[real])
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))[:len(digests)]
    places = np.arange(len(digests))
    repeat = places - np.maximum.accumulate(np.where(new, places, 0))
    return owner, mix(digests + repeat.astype(np.uint64) * _CHECK)


def _places(owner: np.ndarray, digests: np.ndarray, cells: int) -> np.ndarray:
    """Each piece's cell in the three parts of its text's table."""
    third = cells // 3
    spread = [(digests * np.uint64(odd) >> np.uint64(16)).astype(np.int64) % third for odd in _SPREAD]
    return np.stack([owner * cells + i * third + place for i, place in enumerate(spread)])


def _checksum(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ _CHECK) >> np.uint64(32)).astype(np.uint32)


class Tables:
    """Lookup tables of ``cells`` cells for ``n`` texts."""

    def __init__(self, n: int, cells: int) -> None:
        self.cells = cells
        self.count = np.zeros(n * cells, np.int64)
        self.digest, self.check = np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint32)

    def add(self, found: Pieces, sign: np.ndarray | int = 1) -> np.ndarray:
        """Add pieces, or take them out with sign -1; returns the cells that changed."""
        at = _places(*found, self.cells)
        for row in at:
            np.add.at(self.count, row, sign)
            np.bitwise_xor.at(self.digest, row, found[1])
            np.bitwise_xor.at(self.check, row, _checksum(found[1]))
        return at.ravel()

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what the tables hold: for each piece its text, digest and sign, and for
        each text whether its table came out empty."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = np.flatnonzero(self.count)
        for _ in range(self.cells):  # each round empties a cell, unless a checksum misled it
            if not len(at):
                break
            at = at[(np.abs(self.count[at]) == 1) & (self.check[at] == _checksum(self.digest[at]))]
            owner, digests, sign = at // self.cells, self.digest[at], self.count[at]
            order = np.lexsort((digests, owner))  # a piece may be alone in several cells
            first = np.append(True, (np.diff(owner[order]) != 0) | (np.diff(digests[order]) != 0))[:len(order)]
            chosen = order[first]
            owner, digests, sign = owner[chosen], digests[chosen], sign[chosen]
            found.append((owner, digests, sign))
            at = np.unique(self.add((owner, digests), -sign))
        left = ((self.count != 0) | (self.digest != 0)).reshape(-1, self.cells).any(axis=1)
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)]
        return (*parts, ~left)

    def texts(self) -> list[str]:
        """Each table as text."""
        raw = np.zeros(len(self.count), _CELL)
        raw["count"], raw["digest"], raw["check"] = self.count, self.digest, self.check
        size = self.cells * raw.itemsize
        data = raw.tobytes()
        return [base64.b64encode(data[i:i + size]).decode() for i in range(0, len(data), size)]


def likeness(a: Pieces, b: Pieces, n: int) -> np.ndarray:
    """The share of all pieces of two versions that both have, for ``n`` pairs of texts."""
    sizes = [np.bincount(p[0], minlength=n) for p in (a, b)]
    only = np.zeros((2, n), np.int64)
    open_, cells = np.arange(n), CELLS
    while len(open_):
        place = np.full(n, -1)
        place[open_] = np.arange(len(open_))
        tables = Tables(len(open_), cells)
        for (owner, digests), sign in ((a, 1), (b, -1)):
            chosen = place[owner] >= 0
            tables.add((place[owner[chosen]], digests[chosen]), sign)
        owner, _, sign, empty = tables.peel()
        for side, s in enumerate((1, -1)):
            only[side, open_] = np.bincount(owner[sign == s], minlength=len(open_))
        open_, cells = open_[~empty], cells * GROWTH
    union = sizes[0] + only[1]
    return np.where(union > 0, (sizes[0] - only[0]) / np.maximum(union, 1), 1.0)


def compare(versions: list[str], keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, 2 << 20):
            n = batch.num_rows
            found = {name: pieces(hasher, batch.column(name)) for name in ["text", *versions]}
            columns = {name: batch.column(name) for name in keep}
            for name, own in found.items():
                tables = Tables(n, CELLS)
                tables.add(own)
                columns[f"{name}_fingerprint"] = pa.array(tables.texts())
            for name in versions:
                columns[f"{name}_likeness"] = pa.array(likeness(found["text"], found[name], n))
            yield pa.RecordBatch.from_pydict(columns)
    return run


def compare_versions(docs: DataFrame, versions: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints of every document and of other versions of it, and how alike they are.

    ``docs`` has a column text and another one for each name in ``versions``.  One row per
    input row: the columns in ``keep``, text_fingerprint, and for each version its
    <name>_fingerprint and <name>_likeness, the share of all pieces that both have.
    """
    names = ["text", *versions]
    added = ", ".join([*[f"{c}_fingerprint string" for c in names], *[f"{c}_likeness double" for c in versions]])
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(added).fields])
    return docs.select(*dict.fromkeys([*keep, *names])).mapInArrow(compare(versions, keep), schema)


def changed_pieces(old: str, new: str) -> tuple[set[int], set[int]] | None:
    """What two stored fingerprints tell of an edit: digests of the pieces that went and of
    those that came.  None if too much has changed for tables of this size."""
    tables = Tables(1, CELLS)
    a, b = (np.frombuffer(base64.b64decode(t), _CELL) for t in (old, new))
    tables.count += a["count"].astype(np.int64) - b["count"]
    tables.digest ^= a["digest"] ^ b["digest"]
    tables.check ^= a["check"] ^ b["check"]
    _, digests, sign, empty = tables.peel()
    return (set(digests[sign > 0].tolist()), set(digests[sign < 0].tolist())) if empty[0] else None
