"""Stages that drop and repeat documents, on made-up rows whose columns clash with inner names."""

from __future__ import annotations

from collections import Counter

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _copy_key string, _copy string, "
          "_copies string, _id string, row string")


def _docs(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", i, f"k{i}", f"c{i}", f"n{i}", f"i{i}", f"r{i}")
                                  for i, t in enumerate(texts)], SCHEMA)


def test_one_copy_stays_with_all_its_columns(spark):
    import corpus_pipeline
    docs = _docs(spark, ["a", "b", "a", "", None, "b ", "a"])
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r["doc_id"] in (1, 4, 5, 6))


def test_documents_repeat_as_often_as_the_mix_takes_them(spark):
    import corpus_pipeline
    from adlake.llm.mixture import mix
    docs = _docs(spark, [f"word{i} " * (i % 7) for i in range(60)])
    want = {r["doc_id"]: r["copies"] for r in mix(docs).collect() if r["copies"]}
    rows = corpus_pipeline.repeat_by_weight(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in rows) == want and max(want.values()) > 1
    assert set(map(tuple, rows)) == {tuple(r) for r in docs.collect() if r["doc_id"] in want}
