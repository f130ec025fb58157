"""A quality classifier learnt from trusted good texts and unlabelled web text.

No bad examples are needed.  With the share of good texts (the class prior)
estimated, the risk on unseen bad texts follows from the unlabelled ones minus
the good ones among them; the non-negative form of that estimate is minimised,
so a flexible fit can't push it below zero.

Features are the shape of a text (shares of characters, lengths, repeats) and
how familiar its words, word pairs and letter sequences are from trusted texts.
Those that familiarity is counted on take no part in the fit, as they would
look more familiar than any new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm.decontamination import known_seeds, maybe_known
from forumtone.llm.rolling import mix, slices, text_bytes, words
from forumtone.llm.stages import PIECE_BYTES, written

U64 = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Most texts of each kind (trusted, unlabelled) that a fit takes; they are drawn evenly by a hash of their id.
FIT_TEXTS = 20_000
#: Groups of bytes whose shares are features.
BYTE_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?", "'\"-()", "#$%&*+=@", "|<>[]{}\\/^_~`")

#: Kinds of sequences that are counted, each in a table of 2**TABLE_BITS hashed places.
SEQUENCES, TABLE_BITS = ("four bytes", "word", "two words"), 18


def _group_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[128:] = len(BYTE_GROUPS) + 1
    for i, group in enumerate(BYTE_GROUPS, 1):
        table[list(group.encode())] = i
    return table


def _sequences(raw: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of SEQUENCES: the table places of all that start in `raw`, and where those of each text start and end."""
    out = []
    letters = np.concatenate([_LOWER[raw], np.zeros(3, np.uint8)]).astype(np.uint32)
    four = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    for width, places, bounds in (
        (4, four * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS), offsets),
        (1, hashes >> U64(64 - TABLE_BITS), at),
        (2, mix(hashes + np.append(hashes[1:], U64(0))[: len(hashes)] * U64(3)) >> U64(64 - TABLE_BITS), at),
    ):
        out.append((places.astype(np.int64), bounds[:-1], np.maximum(bounds[1:] - width + 1, bounds[:-1])))
    return out


def sequence_counts(texts: pa.Array) -> np.ndarray:
    """How often each table place of SEQUENCES occurs in the texts: one row per kind."""
    raw, offsets = text_bytes(texts)
    _, _, hashes, at = words(raw, offsets, lower=True)
    out = []
    for places, starts, ends in _sequences(raw, offsets, hashes, at):
        inside = np.zeros(len(places) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, ends, -1)
        out.append(np.bincount(places[np.cumsum(inside[:-1]) > 0], minlength=1 << TABLE_BITS))
    return np.stack(out)


def familiarity(counts: np.ndarray) -> np.ndarray:
    """The logarithm of how often each place occurs, against an even spread; a place never seen counts as a tenth of that."""
    even = np.maximum(counts.sum(axis=1, keepdims=True), 1) / counts.shape[1]
    return np.log(counts / even + 0.1).astype(np.float32)


def text_features(texts: pa.Array, familiar: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of byte groups, length, word length, repeated neighbouring words, and mean familiarity."""
    raw, offsets = text_bytes(texts)
    size, groups = np.diff(offsets), len(BYTE_GROUPS) + 2
    row = np.repeat(np.arange(len(texts)), size)
    counts = np.bincount(row * groups + _group_table()[raw], minlength=len(texts) * groups).reshape(-1, groups)
    starts, ends, hashes, at = words(raw, offsets, lower=True)
    n = np.diff(at)
    owner = np.repeat(np.arange(len(texts)), n)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[again], minlength=len(texts))
    length = np.bincount(owner, ends - starts, minlength=len(texts))
    per_word = np.maximum(n, 1)
    known = []
    for table, (places, first, last) in zip(familiar, _sequences(raw, offsets, hashes, at), strict=True):
        total = np.concatenate([[0.0], np.cumsum(table[places], dtype=float)])
        known.append((total[last] - total[first]) / np.maximum(last - first, 1))
    return np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]), np.log1p(n), np.log1p(length / per_word), np.sqrt(repeats / per_word), *known])


@dataclass(frozen=True)
class QualityModel:
    """A logistic score on standardised features; `familiar` is the table that `text_features` takes."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray = field(repr=False)
    familiar: np.ndarray | None = field(default=None, repr=False)

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic score, given the share `prior` of positives.

    Without positives or unlabelled rows the model scores every text `prior`.
    """
    width = max(positive.shape[1], unlabelled.shape[1])
    prior = float(np.clip(prior, 0.01, 0.99))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), float(np.log(prior / (1 - prior))), np.zeros(width), np.ones(width))
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]) for x in (positive, unlabelled))
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        up, uu = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (zp, zu))
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negatives = uu @ u / len(u) - prior * (up @ p) / len(p)
        if negative_risk >= 0:
            gradient = of_negatives - prior * ((1 - up) @ p) / len(p)
        else:
            gradient = -of_negatives  # bring the estimate back above zero
        gradient = gradient + 1e-4 * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w[:-1], float(w[-1]), mean, scale)


def _drawn(df: DataFrame, id: str, rows: int) -> DataFrame:
    """Up to `rows` rows of `df`, evenly by a hash of the id."""
    share = min(1.0, 0.95 * rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("fit"), id), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(rows)


def _count_sequences(df: DataFrame, text: str) -> np.ndarray:
    """`sequence_counts` of all texts; tasks add up their own first, so what is collected has the size of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(SEQUENCES) << TABLE_BITS, np.int64)
        for batch in batches:
            for _, piece in slices(batch.column(0), PIECE_BYTES):
                total += sequence_counts(piece).ravel()
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total[place])], ["place", "n"])

    found = df.select(text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(SEQUENCES) << TABLE_BITS, np.int64)
    out[found["place"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(len(SEQUENCES), -1)


def _texts_of(texts: DataFrame, ids: DataFrame, id: str) -> DataFrame:
    """The rows of `texts` whose id is in `ids`; most others are told by a table of bits, so that the join doesn't shuffle them.

    They are written, as a task that went on to work on them in Python would hold two Python workers.
    """
    known = known_seeds(ids.select(F.xxhash64(id).alias("seed")))

    @F.arrow_udf("boolean")
    def maybe(seed: pa.Array) -> pa.Array:
        return pa.array(maybe_known(known, seed.to_numpy().view(U64)).astype(bool))

    return written(texts.where(maybe(F.xxhash64(id))).join(ids, id, "left_semi"), "trusted-texts")


def _features(df: DataFrame, text: str, familiar: np.ndarray) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in slices(batch.column(0), PIECE_BYTES):
                yield pa.record_batch([pa.array(list(text_features(piece, familiar)), pa.list_(pa.float64()))], ["x"])

    rows = df.select(text).mapInArrow(run, "x array<double>").toArrow()["x"].to_pylist()
    return np.array(rows, float).reshape(len(rows), text_features(pa.array([""]), familiar).shape[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", fit_texts: int = FIT_TEXTS) -> QualityModel:
    """Learn from the texts that `labels` (id, label 0 or 1) trusts and from unlabelled texts of `docs`.

    The class prior is the mean label.  Half of the ids, by a hash, are for
    counting: all trusted texts among them tell which sequences are familiar.
    The classifier is fitted on the other half, on at most `fit_texts` texts of
    each kind.  Null labels and ids are left out; null texts count as empty.
    Without a trusted text to fit on, every text scores the prior.
    """
    known = labels.select(id, F.col(label).alias("label")).where(F.col(id).isNotNull() & F.col("label").isNotNull())
    prior = known.agg(F.avg("label")).first()[0]
    texts = docs.select(id, F.coalesce(F.col(text), F.lit("")).alias(text))
    counting = F.pmod(F.xxhash64(F.lit("half"), id), F.lit(2)) == 0
    trusted = known.where("label = 1").select(id).distinct()
    familiar = familiarity(_count_sequences(_texts_of(texts.where(counting), trusted.where(counting), id), text))
    some_trusted = _drawn(trusted.where(~counting), id, fit_texts)
    unlabelled = _drawn(docs.select(id).where(~counting), id, fit_texts).distinct()
    positive, rest = (_features(texts.join(F.broadcast(some), id, "left_semi"), text, familiar) for some in (some_trusted, unlabelled))
    return replace(fit_positive_unlabelled(positive, rest, 0.5 if prior is None else prior), familiar=familiar)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of a text column, from 0 (bad) to 1 (good); null counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(text_features(piece, model.familiar)) for _, piece in slices(column, PIECE_BYTES))]))

    return score(text)
