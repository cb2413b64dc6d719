"""Fingerprints: recovered changes and likeness against sets of pieces, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa


def made_up_pairs() -> list[tuple[str | None, str | None]]:
    rnd = random.Random(9)
    words = ["".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(rnd.choice(words) + rnd.choice("     \n") for _ in range(n))
    pairs = [(t, t[:len(t) // 2] + text(50)) for t in (text(n) for n in (5, 80, 400, 3000))]
    return pairs + [(t, t) for t, _ in pairs] + [(text(100), text(100)), (None, ""), ("", "a"), ("same " * 500, "same " * 400),
                                                 ("\n\n", "\n"), ("x" * 9000, "x" * 9001)]


def test_likeness_is_the_share_of_common_pieces(spark):
    from adlake.llm.fingerprints import compare_versions, pieces
    from adlake.llm.spans import SpanHasher
    pairs = made_up_pairs()
    docs = spark.createDataFrame([(i, a, b, "kept") for i, (a, b) in enumerate(pairs)],
                                 "doc_id long, text string, other string, cells string").repartition(2)
    found = {r["doc_id"]: r for r in compare_versions(docs, ["other"], keep=["doc_id", "cells"]).collect()}
    assert sorted(found) == list(range(len(pairs)))
    for i, (a, b) in enumerate(pairs):
        one, two = [set(pieces(SpanHasher(), pa.array([t or ""]))[1].tolist()) for t in (a, b)]
        assert found[i]["other_likeness"] == (len(one & two) / len(one | two) if one | two else 1.0)
        assert (found[i]["text_fingerprint"] == found[i]["other_fingerprint"]) == ((a or "") == (b or ""))
        assert found[i]["cells"] == "kept"
    assert 0.2 < found[2]["other_likeness"] < 0.8 and found[8]["other_likeness"] < 0.1
    assert compare_versions(docs.limit(0), ["other"], keep=["doc_id"]).count() == 0


def test_stored_fingerprints_tell_what_changed():
    from adlake.llm.fingerprints import CELLS, Tables, changed_pieces, pieces
    from adlake.llm.spans import SpanHasher
    lines = [f"paragraph {i}\n" for i in range(200)]
    edited = [*lines[:20], "a new one\n", *lines[21:]]
    texts = pa.array(["".join(lines), "".join(edited), "".join(lines[:90])])
    owner, digests = pieces(SpanHasher(), texts)
    tables = Tables(3, CELLS)
    tables.add((owner, digests))
    sets = [set(digests[owner == i].tolist()) for i in range(3)]
    first, second, third = tables.texts()
    assert changed_pieces(first, second) == (sets[0] - sets[1], sets[1] - sets[0])
    assert changed_pieces(first, first) == (set(), set()) and changed_pieces(first, third) is None


def test_larger_tables_recover_every_piece():
    import numpy as np
    from adlake.llm.fingerprints import Tables
    digests = np.random.default_rng(1).integers(1, 1 << 63, 1000, dtype=np.uint64)
    owner = np.sort(np.random.default_rng(2).integers(0, 3, 1000))
    tables = Tables(3, 900)
    tables.add((owner, digests))
    found_owner, found, sign, empty = tables.peel()
    assert empty.all() and (sign == 1).all()
    assert Counter(zip(found_owner.tolist(), found.tolist())) == Counter(zip(owner.tolist(), digests.tolist()))
