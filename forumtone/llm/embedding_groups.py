"""Group near-duplicate embeddings: sorted passes find the groups, and links are then counted within each group.

In every pass, vectors stand in the order of several random hashes put
together, so that similar ones are often neighbours, and each is compared with
those around it.  Pairs that are similar join groups over all passes.  As all
links of a vector lie within its group, they are counted there, exactly.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm.components import connected_components
from forumtone.llm.stages import groups, written
from forumtone.llm.vectors import is_finite, matrix

#: Orders in which vectors are compared with their neighbours, and hashes that make up each order.
PASSES, HASHES = 10, 4
#: A vector is compared with at least so many before it and after it.
WINDOW = 128
#: Members of a group that are compared at once; a larger group is dealt into blocks, and every two blocks meet.
BLOCK = 4_096


@functools.lru_cache(maxsize=2)
def _rotations(width: int) -> np.ndarray:
    """A random rotation for each pass and hash."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(PASSES * HASHES, width, width)))[0]


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, however large or small they are."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sort_keys(vectors: np.ndarray) -> np.ndarray:
    """The place of each vector in each pass: one column per pass.

    A hash is the axis to which a vector is nearest after a random rotation.
    """
    width = vectors.shape[1]
    out = np.zeros((len(vectors), PASSES), np.int64)
    for i, rotation in enumerate(_rotations(width)):
        turned = vectors @ rotation
        axis = np.abs(turned).argmax(axis=1)
        out[:, i // HASHES] = out[:, i // HASHES] * 2 * width + 2 * axis + (turned[np.arange(len(turned)), axis] > 0)
    return out


def _passes(vectors: DataFrame) -> DataFrame:
    """Every vector once for each pass, with its place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                keys = sort_keys(directions(matrix(rows.column("vector"), size)))
                for turn in range(PASSES):
                    yield pa.record_batch([pa.array(np.full(len(rows), turn)), pa.array(keys[:, turn]), *rows.columns], names)

    names = ["turn", "place", "node", "kind", "vector"]
    return vectors.select("node", "kind", "vector").mapInArrow(run, f"turn long, place long, node long, kind long, {vectors.select('vector').schema.simpleString()[7:-1]}")


def _joined(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of columns that connect what `similar` connects; row i stands for the i-th of the last columns."""
    rows, columns = similar.shape
    label = np.arange(columns)
    while True:
        lowest = np.where(similar, label, columns).min(axis=1)
        new = np.minimum(label, np.where(similar, lowest[:, None], columns).min(axis=0))
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(columns))
    yield from zip(moved.tolist(), label[moved].tolist(), strict=True)


def _neighbour_links(sorted_rows: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) between nodes that similar neighbours connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, before = None, None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            turn, kind, node = (batch.column(c).to_numpy() for c in ("turn", "kind", "node"))
            cuts = [0, *(np.flatnonzero((turn[1:] != turn[:-1]) | (kind[1:] != kind[:-1])) + 1).tolist(), len(batch)]
            for first, last in itertools.pairwise(cuts):
                if key != (key := (turn[first], kind[first])):
                    nodes = before = None
                for at in range(first, last, WINDOW):
                    rows = batch.column("vector").slice(at, min(WINDOW, last - at))
                    tile = directions(matrix(rows, len(rows[0])))
                    nodes = node[at : at + len(tile)] if nodes is None else np.append(nodes, node[at : at + len(tile)])
                    before = tile if before is None else np.concatenate([before, tile])
                    similar = tile @ before.T >= cosine
                    if similar.sum() > len(tile):
                        found += [(int(nodes[a]), int(nodes[b])) for a, b in _joined(similar)]
                    nodes, before = nodes[-WINDOW:], before[-WINDOW:]
            yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return sorted_rows.mapInArrow(run, "a long, b long")


def _dealt(members: DataFrame, cosine: float) -> DataFrame:
    """Deal the members of each component into parts in which all that may be linked meet.

    Most components are one part.  In a larger one, members within half the
    angle of the centre are all linked with each other, and are only counted;
    the others meet every block.  Returns the members' columns with part, side
    (block), meets (the other block of this part) and sure (members known to
    be linked without a look).
    """
    large = members.groupBy("component").count().where(F.col("count") > BLOCK)
    few = members.join(large, "component", "left_anti").select("*", F.col("component").alias("part"), *(F.lit(0).cast("long").alias(c) for c in ("side", "meets", "sure")))
    many = members.join(large.select("component"), "component")

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    many = many.withColumn("length", F.sqrt(product(F.col("vector"), F.col("vector"))))
    mean = many.select("component", "length", F.posexplode("vector")).groupBy("component", "pos").agg(F.avg(F.col("col") / F.col("length")).alias("x"))
    mean = mean.groupBy("component").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda x: x["x"]).alias("centre"))
    mean = mean.withColumn("size", F.sqrt(product(F.col("centre"), F.col("centre"))))
    many = many.join(mean, "component")
    # Not a number, as very large components give, is not near either.
    along = product(F.col("vector"), F.col("centre")) / (F.col("length") * F.col("size"))
    many = many.withColumn("near", F.coalesce(along.between(math.sqrt((1 + cosine) / 2) + 1e-9, 1.1), F.lit(False))).drop("length", "size", "centre")
    count = many.groupBy("component").agg(
        F.ceil(F.count_if("near") / BLOCK).alias("near_blocks"), F.ceil(F.count_if(~F.col("near")) / BLOCK).alias("far_blocks"),
        F.coalesce(F.sum(F.when(F.col("near"), F.col("copies"))), F.lit(0)).alias("near_copies"),
    )
    many = many.join(count, "component")
    side = F.when(F.col("near"), F.pmod(F.xxhash64("node"), F.greatest("near_blocks", F.lit(1)))).otherwise(F.col("near_blocks") + F.pmod(F.xxhash64("node"), F.greatest("far_blocks", F.lit(1))))
    # The first "meeting" of a near member, with number -1, is with all other near ones.
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("near_blocks") + F.col("far_blocks") - 1)
    far_blocks = F.filter(all_blocks, lambda b: b >= F.col("near_blocks"))
    meets = F.when(F.col("near"), F.concat(F.array(F.lit(-1).cast("long")), far_blocks)).otherwise(all_blocks)
    many = many.withColumn("side", side).withColumn("meets", F.explode(meets))
    sure = F.when(F.col("meets") == -1, F.col("near_copies") - F.col("copies")).otherwise(F.lit(0)).cast("long")
    part = F.xxhash64("component", F.least("side", "meets"), F.greatest("side", "meets"))
    return few.unionByName(many.select(*members.columns, part.alias("part"), "side", "meets", sure.alias("sure")))


def _link_counts(dealt: DataFrame, cosine: float) -> DataFrame:
    """For each node and part, how many other vectors there are linked with it."""

    def count(part: pa.Table) -> np.ndarray:
        side, meets, copies, sure = (part[c].to_numpy() for c in ("side", "meets", "copies", "sure"))
        if meets[0] == -1:
            return sure
        column = part["vector"].combine_chunks()
        vectors, out = directions(matrix(column, len(column[0]))), np.zeros(len(part), np.int64)
        for at in range(0, len(part), 512):
            linked = vectors[at : at + 512] @ vectors.T >= cosine
            own = np.arange(len(linked))
            linked[own, own + at] = False
            linked &= (side[at : at + 512, None] != side) | (side == meets)
            out[at : at + 512] = linked @ copies
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "part", "rows", BLOCK):
            parts = table["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            links = [count(table.slice(a, b - a)) for a, b in itertools.pairwise(cuts)]
            yield pa.record_batch([table["node"].combine_chunks(), pa.array(np.concatenate(links))], ["node", "links"])

    dealt = dealt.select("part", "node", "side", "meets", "sure", "copies", "vector", F.lit(1).cast("long").alias("rows"))
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(run, "node long, links long")


def embedding_groups(vectors: DataFrame, cosine: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Groups of vectors of the same label that are linked by their cosine: one row per row of `vectors`.

    Returns the id, n_links (other rows whose cosine is at least `cosine`),
    component_id (smallest id reachable over links, its own included) and kept
    (whether that is its own).  Only similar pairs are linked; the passes can
    miss a group of two whose cosine is barely high enough, once in some
    hundred such groups in a table of billions.

    Rows with a null label are linked with nothing, nor are vectors that are
    null, empty or zero or hold null or non-finite components, nor are vectors
    of different lengths.  Rows that share an id are rows of their own.  A
    group of only null ids has a null component_id.
    """
    ok = is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()
    kind = F.xxhash64(F.col(label), F.size(vector))
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), F.when(ok, kind).alias("kind"), F.col(vector).alias("vector"),
        F.when(ok, F.xxhash64(kind, vector)).alias("hash_a"), F.when(ok, F.xxhash64(vector, kind)).alias("hash_b"),
    )
    # Equal vectors are one node from here on.
    distinct = rows.where("hash_a IS NOT NULL").groupBy("hash_a", "hash_b").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector"))
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    order = ["turn", "kind", "place", "node"]
    links = _neighbour_links(_passes(distinct).repartitionByRange(*order).sortWithinPartitions(*order), cosine)
    group = connected_components(links)
    members = written(distinct.join(group, "node").select("node", "component", "copies", "vector"), "grouped-vectors")
    counts = _link_counts(_dealt(members, cosine), cosine).groupBy("node").agg(F.sum("links").alias("links"))
    node = distinct.select("hash_a", "hash_b", "node", "first", "copies").join(group, "node", "left").join(counts, "node", "left")
    node = written(node.withColumn("component", F.coalesce("component", "node")), "linked-vectors")
    least = node.groupBy("component").agg(F.min("first").alias("least"))
    node = node.join(least, "component").select("hash_a", "hash_b", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("id", "hash_a", "hash_b").join(node, ["hash_a", "hash_b"], "left").withColumn("component", F.coalesce("least", "id"))
    return out.select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
