"""Byte-pair encoding as a stream, and decoding back to text.

The encoder is a transducer over a word's symbols.  In byte-pair encoding the last token
of every prefix is settled by its neighbour alone: a token may follow another one if no
merge joins across their boundary before both are complete.  So the encoder keeps, for
the last ``lookahead`` symbols (the longest token the merge list can build), the token
that ends there and where it starts.  As soon as all of those paths share a token, no
later symbol can change it and it is emitted.  Memory is bounded however long a word is.

The decoder is a state machine from token bytes to text, which holds back an unfinished
UTF-8 sequence until the next token completes it.

Null texts count as empty and give no tokens.  The vocabulary is a ``tokenizers`` JSON
file of byte-level BPE with a split pattern, with or without word-end marks.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.rows import slices

#: Words remembered by each task.
REMEMBERED_WORDS = 1 << 18


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """The merge list, and which tokens may stand side by side."""

    def __init__(self, merges: Iterable[tuple[str, str]], suffix: str) -> None:
        self.suffix = suffix
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.lookahead = max((len(t.removesuffix(suffix) if suffix else t) for t in self.parts), default=1)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces at a token's edge from single symbol to whole, each with the rank that ends it."""
        if (token, side) not in self.edges:
            pieces, piece, ends = [], token, 1 << 62
            while piece in self.parts:
                pieces.append((piece, ends))
                ends = self.parts[piece][2]
                piece = self.parts[piece][side]
            self.edges[token, side] = [*pieces, (piece, ends)][::-1]
        return self.edges[token, side]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the boundary between two tokens outlives all merges."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get((x, y), 1 << 62)
            if across < x_ends and across <= y_ends:
                return False
            if i == len(a) - 1 and j == len(b) - 1:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1


class Transducer:
    """Turns a stream of symbols into tokens, emitting each once it is stable."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.follows: dict[tuple[str, str], bool] = {}

    def _learn(self, left: str, right: str) -> None:
        if len(self.follows) >= 4 * REMEMBERED_WORDS:
            self.follows.clear()
        self.follows[left, right] = self.merges.may_follow(left, right)

    def tokens(self, symbols: str) -> Iterator[str]:
        """The tokens of one word, given as byte symbols without its word-end mark."""
        reach, built, follows = self.merges.lookahead, self.merges.parts, self.follows
        ends: dict[int, tuple[str, int]] = {0: ("", 0)}  # position: the token that ends there, and its start
        done = 0
        for i in range(1, len(symbols) + 1):
            mark = self.merges.suffix if i == len(symbols) else ""
            for start in range(i - 1, max(done, i - reach) - 1, -1):
                token = symbols[start:i] + mark
                if token in built or i - start == 1:
                    left = ends[start][0]
                    if left and (left, token) not in follows:
                        self._learn(left, token)
                    if not left or follows[left, token]:
                        ends[i] = (token, start)
                        break
            if i % (2 * reach) == 0 and i < len(symbols):
                stable = self._shared(ends, i, reach)
                yield from self._path(ends, stable, done)
                ends = {k: v for k, v in ends.items() if k >= stable}
                done = stable
        yield from self._path(ends, len(symbols), done)

    @staticmethod
    def _shared(ends: dict[int, tuple[str, int]], last: int, reach: int) -> int:
        """The latest position that the paths to all of the last ``reach`` positions go through."""
        live = {k for k in range(last - reach + 1, last + 1) if k in ends}
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(ends[latest][1])
        return live.pop()

    @staticmethod
    def _path(ends: dict[int, tuple[str, int]], at: int, start: int) -> list[str]:
        found = []
        while at > start:
            token, at = ends[at]
            found.append(token)
        return found[::-1]


class Encoder(dict):
    """Text to token IDs.  As a mapping: word to IDs, remembering a bounded number of words."""

    def __init__(self, spec: dict) -> None:
        super().__init__()
        model = spec["model"]
        self.vocab = model["vocab"]
        self.byte_symbol = byte_symbols()
        self.transducer = Transducer(Merges(map(tuple, model["merges"]), model.get("end_of_word_suffix") or ""))
        kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.composed, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        symbols = "".join([self.byte_symbol[b] for b in word.encode()])
        ids = tuple([self.vocab[t] for t in self.transducer.tokens(symbols)])
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _plain(self, text: str) -> Iterator[int]:
        if self.composed:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            text = text.replace("Σ", "σ").lower()  # a capital sigma has one lower case here
        return chain.from_iterable(map(self.__getitem__, self.words.findall(text)))

    def encode(self, text: str) -> Iterator[int]:
        """The token IDs of one text; special tokens spelt out in it become their IDs."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield self.special[part]
            elif part:
                yield from self._plain(part)


class Decoder:
    """Token IDs to text.  ``plain`` gives readable text; otherwise as the vocabulary file says."""

    def __init__(self, spec: dict, plain: bool = False) -> None:
        pieces = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = {t["content"] for t in spec["added_tokens"]}
        suffix = spec["model"].get("end_of_word_suffix") or ""
        as_bytes = {ord(c): b for b, c in enumerate(byte_symbols())}
        self.between = b""
        self.table = [b""] * (max(pieces.values()) + 1)
        for piece, i in pieces.items():
            if piece in special or not (plain or spec.get("decoder")):
                self.table[i] = piece.encode()
            else:
                ends = bool(suffix) and piece.endswith(suffix)
                body = piece.removesuffix(suffix) if suffix else piece
                self.table[i] = bytes(as_bytes[ord(c)] for c in body) + b" " * ends
        if not (plain or spec.get("decoder")):
            self.between = b" "

    def decode(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        """Pieces of text; bytes of an unfinished character wait for the next piece."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids, started = list(ids), False
        for at in range(0, len(ids), step):
            piece = self.between.join([self.table[i] for i in ids[at:at + step]])
            yield state.decode(self.between + piece if started else piece)
            started = True
        yield state.decode(b"", final=True)


def _round_trip(spec_text: str, plain: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(spec_text)
        encoder, decoder = Encoder(spec), Decoder(spec, plain)
        for part in slices(batches):
            flat, offsets, texts = array("i"), [0], []
            for text in part.column("text"):
                flat.extend(encoder.encode(text.as_py() or ""))
                texts.append("".join(decoder.decode(flat[offsets[-1]:])))
                offsets.append(len(flat))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, vocabulary_file: str, plain: bool = False) -> DataFrame:
    """One row per document: doc_id, ids (its tokens), decoded (the text those give back)."""
    with open(vocabulary_file, encoding="utf-8") as f:
        spec_text = f.read()
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_round_trip(spec_text, plain), "doc_id long, ids array<int>, decoded string"))
