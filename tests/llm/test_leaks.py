"""Benchmark passages with replaced and repeated words, compared with every way to line two texts up."""

import itertools
import time

import numpy as np

from forumtone.llm.decontamination import MASKS, leaked_passages


def best(item, doc):
    """The best place of the item in the document, trying all: (start, end, equal), or None."""
    out = None
    for shift in range(-len(item), len(doc)):
        same = {i for i in range(len(item)) if 0 <= i + shift < len(doc) and item[i] == doc[i + shift]}
        inside = range(max(0, -shift), min(len(item), len(doc) - shift) - 19)
        good = [i for i in inside if len(same & set(range(i, i + 20))) >= 16]
        if good:
            out = max(out or (0,), (len(same), good[0] + shift, good[-1] + shift + 20))
    return out and (*out[1:], out[0])


def test_passages_with_replaced_words_match_all_places(spark):
    rng = np.random.default_rng(5)
    items = {i: [str(w) for w in rng.integers(0, (3, 40, 1000)[i % 3], rng.integers(20, 60))] for i in range(12)}
    docs = {}
    for d in range(80):
        item = items[int(rng.integers(12))]
        start = int(rng.integers(0, len(item) - 19))
        passage = [w if rng.random() > 0.15 else "other" for w in item[start : start + int(rng.integers(18, 40))]]
        docs[d] = [str(w) for w in rng.integers(0, 1000, rng.integers(0, 30))] + passage + [str(w) for w in rng.integers(0, 40, rng.integers(0, 30))]
    want = {(d, i, *found) for d, doc in docs.items() for i, item in items.items() if (found := best(item, doc))}
    tables = [spark.createDataFrame([(k, " ".join(w), 1, 2) for k, w in x.items()], f"{id} long, text string, row int, seed int") for x, id in ((docs, "doc_id"), (items, "item_id"))]
    assert len(want) > 40 and set(map(tuple, leaked_passages(*tables).collect())) == want


def test_every_choice_of_four_replaced_words_leaves_a_seed():
    looks = [sum(1 << (at + i) for i, c in enumerate(mask) if c == "1") for mask in MASKS for at in range(21 - len(mask))]
    gone = np.array([sum(1 << i for i in four) for four in itertools.combinations(range(20), 4)])
    assert np.any([gone & look == 0 for look in looks], axis=0).all()


def test_repeated_words_take_seconds(spark):
    docs = spark.createDataFrame([(1, "zero " * 100_000), (2, "one two " * 50_000), (3, "else")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "zero " * 1_000), (2, "0 " * 1_000)], "item_id long, text string")
    start = time.monotonic()
    assert [tuple(r) for r in leaked_passages(docs, items).collect()] == [(1, 1, 99_000, 100_000, 1_000)]
    assert time.monotonic() - start < 60
