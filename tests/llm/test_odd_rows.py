"""Operators on small made-up tables: nulls, empty and long texts, repeated rows, ties, clashing columns, empty tables."""

import collections
import itertools
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone.llm import fuse_filter, grammar
from forumtone.llm.decontamination import leaked_passages
from forumtone.llm.exact_duplicates import exact_duplicates
from forumtone.llm.jobs import PIECE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from forumtone.llm.mixing import key_bin, mix_sources
from forumtone.llm.near_duplicates import near_duplicates
from forumtone.llm.quality import fit_quality, quality_score
from forumtone.llm.repeated_bytes import remove_repeated_bytes
from forumtone.llm.repeated_passages import remove_repeated_passages
from forumtone.llm.secrets import MORE_RULES, Rule, find_secrets
from forumtone.llm.token_counts import TokenCounter, count_tokens
from forumtone.llm.token_files import WordEncoder, read_document, token_index, write_tokens

WORDS = " ".join(f"w{i % 97}x{i}" for i in range(90))
# Made up for the test: text, kept, size, start, n and key clash with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, kept string, size int, start int, n int, key int, node int"
ROWS = [
    (1, WORDS, "a"), (2, WORDS, "a"), (2, WORDS, "a"), (3, None, None), (4, "", "b"), (None, WORDS, "b"), (None, None, None),
    (5, "again " * 30_000, "b"), (6, "é ü 日本 \t\n", "c"), (7, WORDS + " and more", "c"), (8, " \n ", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", 1, 2, 3, 4, 5) for r in ROWS], SCHEMA)


def operators(spark, scratch):
    def files(df):
        write_tokens(df, f"{scratch}/{df.count()}", tokenizer_file(WORD_TOKENIZER), 2)
        return token_index(spark, f"{scratch}/{df.count()}")

    return [
        find_secrets, near_duplicates, files, lambda df: count_tokens(df, tokenizer_file(PIECE_TOKENIZER)), mix_sources,
        remove_repeated_passages, remove_repeated_bytes, lambda df: exact_duplicates(df.where("doc_id < 3"), df.where("doc_id >= 3 OR doc_id IS NULL")),
    ]


def test_every_row_gets_one_result_and_empty_tables_none(spark, docs, scratch):
    want = sorted((r[0] for r in ROWS), key=str)
    for operator in operators(spark, scratch):
        assert sorted((r["doc_id"] for r in operator(docs).collect()), key=str) == want
        assert operator(docs.where("false")).collect() == []


def test_groups_of_odd_rows(docs):
    near = {(r.doc_id, r.n_shingles): r for r in near_duplicates(docs, shingle=3, percent=85).collect()}
    assert near[2, 88].component_id == near[7, 90].component_id == near[None, 88].component_id == 1
    assert near[3, 0].kept and near[4, 0].kept and near[8, 0].kept and near[5, 1].component_id == 5
    same = {(r.doc_id, r.group_size): r.keep_id for r in exact_duplicates(docs.where("doc_id <= 2"), docs.where("doc_id > 2 OR doc_id IS NULL")).collect()}
    assert same[1, 4] == same[None, 4] == 2 and same[3, 3] == same[4, 3] == 4


def test_removals_of_odd_rows(docs):
    cut = {(r.doc_id, r.n_words): (r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert cut[1, 90] == (0, WORDS) and cut[2, 90] == cut[None, 90] == (90, "") and cut[7, 92] == (90, "and more")
    assert cut[5, 30_000][0] == 0 and cut[3, 0] == (0, "")
    raw = {(r.doc_id, r.n_bytes): (r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert raw[1, len(WORDS)] == (len(WORDS), b"") and raw[7, len(WORDS) + 9] == (len(WORDS), b" and more")
    assert raw[5, 180_000] == (180_000, b"")


def test_windows_of_one_anchor_with_many_stretches_are_counted(docs, monkeypatch):
    want = sorted(map(str, remove_repeated_bytes(docs, width=60).collect()))
    monkeypatch.setattr("forumtone.llm.repeated_bytes.INDEX_STRETCHES", 0)
    assert sorted(map(str, remove_repeated_bytes(docs, width=60).collect())) == want


def test_large_groups_of_near_copies_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("forumtone.llm.near_duplicates.BLOCK", 7)
    from tests.llm import plain

    # Made-up copies of one text, each with a few words changed.
    rng = np.random.default_rng(5)
    texts = {}
    for d in range(60):
        words = WORDS.split()
        for at in rng.choice(90, rng.integers(0, 9), replace=False):
            words[at] = f"v{rng.integers(4)}"
        texts[d] = " ".join(words)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.near_groups(texts, 3, 85)


def test_passages_with_replaced_words_are_found(spark, docs):
    item = " ".join(f"term{i}" for i in range(30))
    near = item.replace("term7 ", "other ").replace("term20", "OTHER,").upper()
    far = " ".join(f"term{i}" if i % 2 else "gap" for i in range(30))
    items = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "two words")], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"start {near} end"), (2, far), (3, None), (4, "")], "doc_id long, text string")
    assert [tuple(r)[:2] + (r.equal,) for r in leaked_passages(texts, items).collect()] == [(1, 1, 28)]
    assert leaked_passages(texts, items.where("false")).collect() == leaked_passages(texts.where("false"), items).collect() == []


def test_quality_without_labels_scores_the_prior(spark, docs):
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    for known, want in ((labels.where("false"), 0.5), (labels, None)):
        scores = [r[0] for r in docs.select(quality_score(fit_quality(docs, known), docs["text"])).collect()]
        assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)
        assert want is None or scores == pytest.approx([want] * len(ROWS))


def test_nonsense_scores_below_the_text_that_it_was_made_from(spark, data_root):
    """Letters change places within a text, made up for the test: its marks, word lengths and shares of letters stay."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rng, rows = np.random.default_rng(4), []
    for r in docs.join(labels.where("quality = 1"), "doc_id").where("length(text) > 200").collect():
        letters = [i for i, c in enumerate(r.text) if c.islower()]
        mixed = list(r.text)
        for i, j in zip(letters, rng.permutation(letters), strict=True):
            mixed[i] = r.text[j]
        rows.append((r.text, "".join(mixed)))
    model = fit_quality(docs, labels)
    pairs = spark.createDataFrame(rows, "text string, mixed string")
    scores = np.array(pairs.select(quality_score(model, F.col("text")), quality_score(model, F.col("mixed"))).collect())
    assert len(scores) > 50 and (scores[:, 0] > scores[:, 1]).mean() > 0.95
    assert (scores[:, 0] >= 0.5).mean() > 0.95 and (scores[:, 1] < 0.5).mean() > 0.8


def test_documents_are_read_on_their_own(spark, docs, scratch):
    from tokenizers import Tokenizer

    write_tokens(docs, f"{scratch}/tokens", tokenizer_file(WORD_TOKENIZER), 2)
    want = [*Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)).encode(WORDS, add_special_tokens=False).ids, 2]
    assert [x.tolist() for x in read_document(spark, f"{scratch}/tokens", 2)] == [want, want]


def test_grammar_round_trips():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.zeros(5000, int), rng.integers(0, 5, 9000), np.tile(rng.integers(0, 900, 70), 60)):
        g = grammar.compress(ids, 1000)
        assert (g.expand(g.symbols) == ids).all() and (g.read(17, 60) == ids[17:60]).all()
        assert len(g.symbols) <= len(ids)


def test_grammar_gives_back_the_whole_sequence_for_small_and_large_ids():
    rng = np.random.default_rng(5)
    for base in (1000, 1 << 31):
        for n in (0, 1, 2, 5000):
            ids = np.repeat(rng.integers(0, 9, n), rng.integers(1, 5, n)).astype(np.uint32)
            ids[ids == 8] = base - 1
            g = grammar.compress(ids, base)
            assert g.ids().tolist() == ids.tolist() == g.expand(g.symbols).tolist()


def test_grammar_leaves_no_pair_that_pays_for_its_rule():
    rng = np.random.default_rng(4)
    for kinds in (1, 2, 3, 40):
        for size in (0, 1, 2, 7, 8, 9, 300, 3000):
            ids = rng.integers(0, kinds, size)
            g = grammar.compress(ids, 1000)
            assert (g.expand(g.symbols) == ids).all()
            uses, last = collections.Counter(), {}
            for i, pair in enumerate(itertools.pairwise(g.symbols.tolist())):
                if last.get(pair) != i - 1:  # uses may not overlap
                    uses[pair] += 1
                    last[pair] = i
            assert max(uses.values(), default=0) < grammar.LEAST_USES


def test_filters_have_no_false_negatives():
    rng = np.random.default_rng(2)
    for n in (0, 1, 3, 500, 20_000):
        keys = rng.integers(0, 1 << 60, n).astype(np.uint64)
        made = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(made, keys).all()
        assert fuse_filter.contains(made, rng.integers(0, 1 << 60, 50_000).astype(np.uint64)).mean() < 0.001


def test_bins_of_a_source_stay_small_with_low_weights(spark):
    n = 40_000
    weight = F.when(F.col("id") % 3 == 0, 0.05).otherwise(1.0)
    keys = spark.range(n).select((-F.log((F.shiftrightunsigned(F.xxhash64("id"), 11) + 0.5) / F.lit(float(1 << 53))) / weight).alias("key"))
    sizes = keys.groupBy(key_bin(F.col("key"), F.lit(n)).alias("bin")).count()
    assert sizes.agg(F.max("count")).first()[0] < n**0.5


def test_secrets_of_many_rules_are_found(spark):
    # Made up for the test: 300 kinds of secrets, each with a prefix of its own, and one text for each.
    names = [chr(97 + i // 26) + chr(97 + i % 26) + "q" for i in range(300)]
    docs = spark.createDataFrame([(i, f"see {name}123 here") for i, name in enumerate(names)], "doc_id long, text string")
    found = find_secrets(docs, tuple(Rule(name, name + "[0-9]+") for name in names)).collect()
    assert {r.doc_id: [tuple(x) for x in r.found] for r in found} == {i: [(name, 4, 10)] for i, name in enumerate(names)}


def test_memory_stays_flat_on_long_words():
    """Texts without spaces are one word each, and there may be any number of them."""
    counter, encoder = TokenCounter(tokenizer_file(PIECE_TOKENIZER)), WordEncoder(tokenizer_file(WORD_TOKENIZER))
    rng, most = np.random.default_rng(2), 0
    for _ in range(30):
        texts = ["".join(row) for row in rng.choice(list("abcdefgh"), (100, 10_000))]
        assert counter.count(texts[0]) > 1_000
        ids, sizes = encoder.encode([t.encode() for t in texts], 2)
        assert len(ids) == sizes.sum() and (sizes > 1_000).all()
        most = max(most, sum(map(len, encoder.words)))
    assert sum(map(len, counter)) < 1_000 and most <= 21_000_000


def test_new_words_reach_the_tokenizer_together(monkeypatch):
    """However plain and odd words alternate, there is one call for each kind, and the ids are the tokenizer's own."""
    encoder, calls, encode_parts = WordEncoder(tokenizer_file(WORD_TOKENIZER)), [], WordEncoder._encode_parts
    monkeypatch.setattr(WordEncoder, "_encode_parts", lambda self, parts, odd: calls.append(odd) or encode_parts(self, parts, odd))
    # Made up for the test: words with and without digits and foreign letters, white space at the ends, and a special string.
    texts = [" ".join(f"word{'abcdefghij'[i % 10] * i}, x{i}y \u0416{i}" for i in range(40)), "  Both \t ends \n", "", " ", "a<|endoftext|>b", "\u00c9T\u00c9!! it's"]
    ids, sizes = encoder.encode([t.encode() for t in texts], 2)
    want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]
    assert sorted(calls) == [False, True]


def test_web_tokens_are_found_in_linear_time():
    """The plain pattern looks at a run of one letter group again from each of its places."""
    rule = next(r for r in MORE_RULES if r.kind == "web_token")
    plain = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
    rng = np.random.default_rng(3)
    for _ in range(3_000):
        text = "".join(rng.choice(["eyJ", "eyJabcdefgh", ".", "-x", "12345678", " "], 12, p=[0.2, 0.3, 0.3, 0.05, 0.1, 0.05]))
        assert [m.span(rule.secret) for m in re.finditer(rule.pattern, text)] == [m.span() for m in plain.finditer(text)]
    start = time.monotonic()
    assert not re.search(rule.pattern, "eyJ" * 350_000)
    assert time.monotonic() - start < 1


def test_repeated_passages_read_the_stretches_of_all_texts_once(spark):
    words = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, words), (2, words), (3, f"{words} more"), (4, "short")], "doc_id long, text string")
    cut = remove_repeated_passages(docs)
    assert {r.doc_id: r.n_removed for r in cut.collect()} == {1: 0, 2: 80, 3: 80, 4: 0}
    # What is left for the last step are the repeated stretches; the tables of all stretches are done with.
    assert {path.split("/")[-4] for path in cut.inputFiles()} == {"repeated-stretches"}
