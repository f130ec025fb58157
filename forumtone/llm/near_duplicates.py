"""Group near-duplicate documents: MinHash signatures, joined by a multi-index, and links checked on full sets.

Two signatures that differ in few places agree in most places of at least one
of their chunks (pigeonhole).  So every signature is filed under each chunk
with every allowed choice of places left out, and all pairs below the distance
meet under some key.  Documents under one key are then linked without comparing
all of them: first each with the key's most typical member, and only where
that leaves several groups, members of different groups with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.components import connected_components
from forumtone.llm.rolling import mix, slices, text_bytes, windows, words
from forumtone.llm.stages import PIECE_BYTES, groups, written

U64 = np.uint64
#: MinHash values in a signature, the chunks it is cut into, and the differing places up to which every pair is found.
PLACES, CHUNKS, DISTANCE = 24, 6, 11
#: Members of one key that are compared at once; more are dealt into blocks, and every two blocks meet in one task.
BLOCK = 1_000
#: Texts compared in a task at once, in bytes.
GROUP_BYTES = 4_000_000
_TURNS = mix(np.arange(1, PLACES + 1, dtype=U64)) | U64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted; a text of fewer words is one shingle."""
    raw, offsets = text_bytes(texts)
    _, _, hashes, at = words(raw, offsets, lower=True)
    every = windows(hashes, shingle)
    short = {n: windows(hashes, n) for n in range(1, shingle)}
    out = []
    for a, b in itertools.pairwise(at.tolist()):
        n = b - a
        out.append(np.unique(every[a : b - shingle + 1]) if n >= shingle else short[n][a : a + 1] if n else np.zeros(0, U64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of sets that are not empty, one row each, cut to 32 bits."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    return np.column_stack([np.minimum.reduceat((flat ^ (turn >> U64(7))) * turn, first) >> U64(32) for turn in _TURNS])


def index_keys(signature: np.ndarray) -> np.ndarray:
    """The keys under which signatures are filed: one per chunk and choice of places that may differ."""
    size = PLACES // CHUNKS
    keys = []
    for chunk in range(CHUNKS):
        for places in itertools.combinations(range(size), size - DISTANCE // CHUNKS):
            key = np.full(len(signature), len(keys) + 1, U64)
            for place in places:
                key = mix(key * U64(0x9E3779B97F4A7C15) + signature[:, chunk * size + place])
            keys.append(key)
    return np.column_stack(keys).view(np.int64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _features(rows: DataFrame, shingle: int) -> DataFrame:
    """Per row: the number of shingles, two hashes of the set, and its index keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in slices(batch.column(0), PIECE_BYTES):
                sets = shingle_sets(piece, shingle)
                full = [s for s in sets if len(s)]
                keys = iter(index_keys(signatures(full)) if full else ())
                sums = [np.array([int(np.add.reduce(mix(s + U64(salt)))) for s in sets], U64).view(np.int64) for salt in (1, 2)]
                listed = pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))
                yield pa.record_batch([*(batch.column(i).slice(at, len(piece)) for i in (1, 2)), pa.array([len(s) for s in sets]), *map(pa.array, sums), listed], names)

    names = ["node", "version", "n", "set_a", "set_b", "keys"]
    return rows.mapInArrow(run, "node long, version long, n long, set_a long, set_b long, keys array<long>")


def _linked_pairs(pairs: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of `pairs` (node, version, other, other_version) whose full sets are similar: rows (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in slices(batch.column(0), PIECE_BYTES):
                one, two = (shingle_sets(x, shingle) for x in (piece, batch.column(1).slice(at, len(piece))))
                good = pa.array([_similar(a, b, percent) for a, b in zip(one, two, strict=True)], pa.bool_())
                yield pa.record_batch([batch.column(i).slice(at, len(piece)).filter(good) for i in (2, 3)], ["a", "b"])

    other = rows.select(F.col("text").alias("other_text"), F.col("node").alias("other"), F.col("version").alias("other_version"))
    both = rows.join(pairs, ["node", "version"]).join(other, ["other", "other_version"])
    return both.select("text", "other_text", "node", "other").mapInArrow(run, "a long, b long")


def _links_within(members: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between different components under one key, as many as join what is similar.

    `members` has part, one, side, key, node, version, component and keys: rows
    of a part are compared, those of the same side only if `one` is true.
    """

    def compare(table: pa.Table, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        node, component, side = (table[c].to_numpy() for c in ("node", "component", "side"))
        component = component.copy()
        keys = np.stack(table["keys"].to_numpy(zero_copy_only=False))
        place = np.argmax(keys == table["key"].to_numpy()[:, None], axis=1)[0]
        flat, size = np.concatenate(sets), np.array(list(map(len, sets)))
        shingles, flat = np.unique(flat, return_inverse=True)
        first, mark = np.cumsum(size) - size, np.zeros(len(shingles), np.int64)
        for i in range(len(sets) - 1):
            # A pair is looked at under the first key that it shares, and not if it is joined already.
            open = component != component[i]
            open[: i + 1] = False
            if not table["one"][0].as_py():
                open &= side != side[i]
            if not open.any() or (place and not (open := open & ~(keys[:, :place] == keys[i, :place]).any(axis=1)).any()):
                continue
            own = flat[first[i] : first[i] + size[i]]
            mark[own] = 1
            both = np.add.reduceat(mark[flat], first)
            mark[own] = 0
            for j in np.flatnonzero(open & (100 * both >= percent * (size + size[i] - both))):
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    yield int(node[i]), int(node[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "part", "size", GROUP_BYTES):
            parts = table["part"].to_numpy()
            cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist() + [len(parts)]
            found = []
            for a, b in itertools.pairwise(cuts):
                part = table.slice(a, b - a)
                found += compare(part, shingle_sets(part["text"].combine_chunks(), shingle))
            yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    joined = rows.join(members, ["node", "version"]).withColumn("size", F.length("text").cast("long"))
    return joined.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by word shingles: one row per row of `docs`.

    Two documents are linked if their sets of `shingle` neighbouring words
    share `percent` of their union.  Returns the id, n_shingles (size of its
    set), component_id (smallest id reachable over links, its own included)
    and kept (whether that is its own).  Words are runs of characters other
    than ASCII white space, A-Z in lower case; a text with fewer words is one
    shingle.  Null and empty texts, and those without words, are linked with
    nothing.  Rows that share an id count as one document.  A null id comes
    after all others; a group of only such rows has a null component_id, and
    one kept row for each different text.
    """
    far = 1 << 62
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(id).cast("long").alias("node")).withColumn("version", F.xxhash64("text"))
    rows = rows.withColumn("node", F.coalesce("node", F.col("version").bitwiseAND(far - 1) + F.lit(far)))
    features = written(_features(rows, shingle), "signatures")
    # Equal sets are one node from here on.
    sets = features.where("n > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("node", "version")).alias("first"), F.first("keys").alias("keys"))
    sets = written(sets.select("set_a", "set_b", "first.*", "keys"), "distinct-sets")
    filed = sets.select("node", "version", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    filed = written(filed.join(shared, "key"), "shared-keys")
    # The member whose keys are the most common is the likeliest to be what the others were copied from.
    typical = filed.groupBy("node", "version").agg(F.sum("members").alias("common"))
    center = filed.join(typical, ["node", "version"]).groupBy("key").agg(F.max(F.struct("common", "node", "version")).alias("center"))
    pairs = filed.join(center, "key").select("node", "version", F.col("center.node").alias("other"), F.col("center.version").alias("other_version"))
    links = written(_linked_pairs(pairs.where("node != other").distinct(), rows, shingle, percent), "links")
    joined = connected_components(links)
    # Keys whose members are still apart: compare those that the centre didn't settle.
    member = filed.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    apart = apart.where("low < high AND n > 2").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    member = member.join(apart, "key").withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
    member = member.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = member.select(
        F.xxhash64("key", F.least("side", "with"), F.greatest("side", "with")).alias("part"), (F.col("side") == F.col("with")).alias("one"),
        "side", "key", "node", "version", "component",
    ).join(sets.select("node", "version", "keys"), ["node", "version"])
    more = written(_links_within(member, rows, shingle, percent), "more-links")
    joined = connected_components(links.union(more))
    group = sets.select("set_a", "set_b", "node").join(joined, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    out = features.select("node", "n", "set_a", "set_b").join(group, ["set_a", "set_b"], "left").withColumn("component", F.coalesce("component", "node"))
    return out.select(
        F.when(F.col("node") < far, F.col("node")).alias(id), F.col("n").alias("n_shingles"),
        F.when(F.col("component") < far, F.col("component")).alias("component_id"), (F.col("node") == F.col("component")).alias("kept"),
    )
