"""The stages from raw documents to token files, each on its own and in a row."""

import collections

import numpy as np
import pytest

import corpus_pipeline as P
from forumtone.llm import jobs

WORDS = " ".join(f"w{i % 97}x{i}" for i in range(90))
# Made up for the test: the last columns clash with names that the stages use inside.
SCHEMA = "doc_id long, text string, source string, time int, times int, doc string, size int, kept boolean, col int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x", 3, False, 4) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [
        (1, WORDS, "a"), (2, WORDS, "a"), (3, None, None), (4, "", "b"), (None, WORDS + " end", "b"), (5, "again " * 30_000, "b"), (6, "é ü 日本 \t\n", "c"),
    ])


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(1, 1), (5, 0), (None, 1), (6, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"term{i}" for i in range(30))), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_filtering_stages_return_the_columns_of_documents(spark, odd, folder):
    rows = set(map(str, odd.collect()))
    for name, stage in P.STAGES[:-1]:
        out = stage(spark, odd, folder)
        assert out.columns == odd.columns and set(map(str, out.collect())) <= rows, name
        assert stage(spark, odd.where("false"), folder).collect() == [], name


def test_one_document_of_each_group_stays(spark, odd, folder):
    kept = [r["doc_id"] for r in P.drop_near_duplicates(spark, odd, folder).collect()]
    assert sorted(kept) == [1, 3, 4, 5, 6]


def test_copies_with_null_or_repeated_ids_go(spark, folder):
    other = " ".join(f"v{i}" for i in range(90))
    docs = table(spark, [(1, WORDS, "a"), (None, WORDS + " end", "a"), (None, other, "b"), (7, "one row twice", "b"), (7, "one row twice", "b"), (7, "same id", "b")])
    kept = [(r["doc_id"], r["text"]) for r in P.drop_near_duplicates(spark, docs, folder).collect()]
    assert sorted(kept, key=str) == [(1, WORDS), (7, "one row twice"), (7, "same id"), (None, other)]


def test_documents_with_benchmark_passages_go(spark, folder):
    leak = "before " + " ".join(f"Term{i}," for i in range(30)) + " after"
    docs = table(spark, [(1, leak, "a"), (2, WORDS, "a"), (3, None, "a")])
    assert [r["doc_id"] for r in P.drop_benchmark_leaks(spark, docs, folder).collect()] == [2, 3]


def test_mix_repeats_documents_as_often_as_they_are_taken(spark, folder):
    rng = np.random.default_rng(3)
    docs = table(spark, [(i, " ".join(["word"] * int(rng.integers(1, 40))), "abc"[i % 3]) for i in range(60)])
    want = {r["doc_id"]: r["taken"] // r["size"] for r in jobs.mix_sources(docs).collect()}
    got = collections.Counter(r["doc_id"] for r in P.mix_to_weights(spark, docs, folder).collect())
    assert got == {d: n for d, n in want.items() if n} and max(got.values()) == 2


def test_mix_meets_targets_with_null_and_repeated_ids(spark, folder):
    rng = np.random.default_rng(4)
    texts = [" ".join([f"word{i}"] * int(rng.integers(1, 40))) for i in range(90)]
    docs = table(spark, [(None if i % 2 else 1, t, "abc"[i % 3]) for i, t in enumerate(texts)] + [(2, texts[0], "a")] * 3)
    size = collections.Counter()
    for r in docs.collect():
        size[r["source"]] += len(r["text"].split())
    target = {r["source_size"]: r["target"] for r in jobs.mix_sources(docs).collect()}
    got = collections.Counter()
    for r in P.mix_to_weights(spark, docs, folder).collect():
        got[r["source"]] += len(r["text"].split())
    assert len(target) == 3 and all(abs(got[s] - target[size[s]]) <= 20 for s in "abc")


def test_pipeline_encodes_what_the_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in P.STAGES[:-1]:
        docs = P.written(stage(spark, docs, folder), "test-stage")
    rows = P.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_copies_of_texts_are_written_compactly(spark):
    docs = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    rows = P.numbered(docs, "compact-rows")
    assert rows.count() == 2 and all(path.endswith(".zstd.parquet") for path in rows.inputFiles())
