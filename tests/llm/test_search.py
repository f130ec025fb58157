"""Ranked search and the operators on embeddings, compared with plain versions over all pairs."""

import numpy as np
import pytest

from forumtone.llm import embedding_groups, jobs, lexical_search
from forumtone.llm.hard_negatives import hard_negatives, moduli, remainders, scores
from tests.llm import plain

VECTOR = "vec_id long, embedding array<float>, label int"


def rows_of(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


def close_vectors(groups, size, width=16, noise=0.035):
    """Made-up vectors in groups around common centres, the noise being close to what still links them."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(groups, width))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return [(g * size + i, (c + noise * rng.normal(size=width)).astype(np.float32).tolist(), g % 2) for g, c in enumerate(centres) for i in range(size)]


def grouped(df):
    assert all(r.kept == (r.vec_id == r.component_id) for r in df.collect())
    return sorted(tuple(r)[:3] for r in df.collect())


def test_vectors_meet_all_that_are_close(spark):
    rows = close_vectors(12, 12) + [(1000, [0.5] * 16, 1), (1001, [0.5] * 16, 1), (1002, [0.5] * 16, 0)]
    assert grouped(embedding_groups.embedding_groups(spark.createDataFrame(rows, VECTOR))) == sorted(plain.vector_groups(rows, 0.98))


def test_large_groups_of_vectors_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "BLOCK", 16)
    rows = close_vectors(2, 70) + close_vectors(1, 40, noise=0.005)
    rows = [(i, v, label) for i, (_, v, label) in enumerate(rows)]
    assert grouped(embedding_groups.embedding_groups(spark.createDataFrame(rows, VECTOR))) == sorted(plain.vector_groups(rows, 0.98))


def test_odd_vectors_are_linked_with_nothing(spark):
    v = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [float("nan"), 2.0, 3.0], [float("inf"), 2.0, 3.0], [1.0, 2.0]]
    rows = [(5, v, 1), (4, v, 1), (4, v, 1), (6, v, None), (7, [3e38, 6e38 / 2, 3e38], 1)] + [(10 + i, x, 1) for i, x in enumerate(odd)]
    table = spark.createDataFrame(rows, VECTOR).withColumnsRenamed({"label": "node"}).selectExpr("*", "'x' AS component", "node AS label")
    assert grouped(embedding_groups.embedding_groups(table)) == sorted(plain.vector_groups(rows, 0.98))
    assert embedding_groups.embedding_groups(spark.createDataFrame([], VECTOR)).count() == 0


def test_ranked_documents_match_full_scoring(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = ({r[0]: r.text for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()} for t in ("documents", "benchmark"))
    assert sorted(map(tuple, jobs.benchmark_neighbours(spark, folder).collect())) == sorted(plain.ranked(docs, items, 50))


def test_ranked_documents_with_odd_texts_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 3)
    monkeypatch.setattr(lexical_search, "CELLS", 100)
    rng = np.random.default_rng(1)
    docs = {i: " ".join(rng.choice(list("abcdefgh"), 1 + i % 9)) for i in range(300)}
    docs |= {300: None, 301: "", 302: "...", 303: "A-b " * 5_000, 304: "Émile ÉMILE émile", 305: "a" * 100_000}
    items = {1: "a b c", 2: "A b, h!", 3: None, 4: "", 5: "émile", 6: "nowhere", 7: "a b c d e f g h"}
    frames = spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = lexical_search.rank_documents(frames[0].selectExpr("*", "1 AS query", "2 AS rank"), frames[1], most=7)
    assert sorted(map(tuple, got.collect())) == sorted(plain.ranked(docs, items, 7))
    assert lexical_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0


@pytest.mark.parametrize(("width", "largest"), [(1, 1), (64, 256), (64, 1 << 20), (3000, 1 << 20)])
def test_scores_from_remainders_are_exact(width, largest):
    a, b = (np.random.default_rng(s).integers(-largest, largest + 1, (9, width)) for s in (1, 2))
    a[0], a[1], b[0] = largest, -largest, largest
    primes = moduli(width, largest)
    assert (scores(remainders(a, primes), remainders(b, primes), primes) == a @ b.T).all()


def test_negatives_match_all_scores(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label in rows_of(spark, folder)]
    assert sorted(map(tuple, jobs.mined_negatives(spark, folder).collect())) == sorted(plain.negatives(rows, lambda i: i % 100 == 0))


def test_negatives_with_odd_and_equal_vectors(spark):
    from pyspark.sql import functions as F

    rows = [(i, [1.0, (i % 4) / 4, 0.5], i % 3) for i in range(60)]
    rows += [(100, None, 1), (101, [1.0, None, 1.0], 1), (102, [float("nan")] * 3, 1), (103, [1.0, 1.0, 1.0], None), (104, [0.0, 0.0, 0.0], 2), (105, [-1.0, -1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, VECTOR).selectExpr("*", "1 AS id", "2 AS part", "3 AS anchor")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain.negatives(rows, lambda i: i % 5 == 0))
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
