"""Every corpus job over a whole table, compared with a plain version."""

import os
import zlib

import pytest

from forumtone.llm import jobs
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_secrets_match_full_scans(spark, folder, docs):
    got = by_id(jobs.secret_spans(spark, folder))
    assert got.keys() == docs.keys()
    for d, t in docs.items():
        want = plain.secrets(t)
        assert got[d].base_sha256 == plain.sha(",".join(want))
        assert set(want) <= set(got[d].spans.split(",")) | {""}
        assert [got[d].n_assign, got[d].n_access, got[d].n_hex] == [sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")]


def test_near_duplicates_match_all_pairs(spark, folder, docs):
    got = by_id(jobs.near_duplicate_groups(spark, folder))
    want = plain.near_groups(docs, 3, 85)
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == want
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


def test_token_files_match_the_tokenizer(spark, folder, docs):
    from tokenizers import Tokenizer

    got, start = by_id(jobs.encoded_corpus(spark, folder)), 0
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    for d in sorted(docs):
        ids = [*tokenizer.encode(docs[d] or "", add_special_tokens=False).ids, 2]
        assert (got[d].start, got[d].n_tokens, got[d].ids_crc32) == (start, len(ids), plain.crc(ids))
        start += len(ids)


def test_quality_scores_separate_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.quality_scores(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    for label in (0, 1):
        right = [r.predicted == label for r in held if r.quality == label]
        assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_leaks_include_all_verbatim_passages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    want = {(d, i) for d, t in texts.items() for i, x in items.items() if x in t}
    assert want and want <= got
    assert len({d for d, _ in got} - {d for d, _ in want}) <= len(texts) // 200


def test_token_counts_match_the_library(spark, folder, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_TOKENIZER))
    got = by_id(jobs.token_counts(spark, folder))
    for d, t in docs.items():
        n = len(model.encode(t or ""))
        assert (got[d].n_bytes, got[d].n_tokens, got[d].over_limit) == (len((t or "").encode()), n, n > 4096)


def test_mix_meets_targets(spark, folder, docs):
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = by_id(jobs.source_mix(spark, folder))
    assert got == by_id(jobs.source_mix(spark, folder))
    sizes = {s: 0 for s in source.values()}
    for d, t in docs.items():
        assert got[d].size == len(plain.WORD.findall(t or "")) and got[d].taken in (0, got[d].size, 2 * got[d].size)
        sizes[source[d]] += got[d].size
    want = plain.targets(sizes)
    for s in sizes:
        own = [got[d] for d in docs if source[d] == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= max(r.size for r in own)


def test_passages_match_all_windows(spark, folder, docs):
    got = by_id(jobs.passages_removed(spark, folder))
    assert {d: (r.n_words, r.n_removed, r.kept_sha256) for d, r in got.items()} == plain.passages(docs, 50)


def test_byte_strings_match_all_windows(spark, folder, docs):
    got = by_id(jobs.byte_strings_removed(spark, folder))
    assert {d: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for d, r in got.items()} == plain.byte_strings(docs, 400)


def test_exact_duplicates_match_equal_texts(spark, folder, docs):
    got = by_id(jobs.exact_duplicate_groups(spark, folder))
    assert {d: (r.keep_id, r.group_size, r.kept, r.text_sha256) for d, r in got.items()} == plain.equal_texts(docs)


def test_tokenizer_folder_is_a_parameter():
    assert jobs.tokenizer_file("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")
