"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

Documents with equal shingle sets form one class.  A class signature is cut
into bands; classes that agree on a band share a bucket.  Every pair of classes
that shares a bucket is compared on the full sets, but never listed: classes
are gathered into blocks of bounded size, each pair of blocks that meets in a
bucket is compared in one task, and only links that join separate parts leave
it.  The links then go through distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.llm.components import connected_components
from aerosonic.llm.shingles import set_fingerprints, shingle_sets
from aerosonic.llm.superminhash import signatures
from aerosonic.llm.wordhash import mix, text_slices
from aerosonic.session import materialize, ship_package

#: Text handled at once by a task; bounds the arrays behind the signatures.
SLICE_BYTES = 1 << 20
#: Shingles of the classes compared together in one task (8 bytes each); a single longer text stands alone.
BLOCK_SHINGLES = 1 << 17
#: Columns of the dense matrices that count common shingles.
_COLUMNS = 4096


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    registers: int = 128,
    band_rows: int = 4,
) -> DataFrame:
    """One row per document row: ``id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when at least ``percent`` per cent of their distinct
    ``words``-word shingles (A-Z as a-z, words split at ASCII blanks) are
    common.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the rows that carry it.  Texts with fewer words are one
    shingle; null, empty and blank texts are linked with nothing.  Repeated rows
    fall into one group; a null id never becomes a component's id unless all its ids are null.
    With 128 registers in bands of four, a pair at 80 per cent shares no bucket with probability 5e-8.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    hashed = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(
        hashed.mapInArrow(
            _sketcher(words, registers, band_rows),
            f"id {id_type}, text_hash long, n_shingles long, node binary, bands array<long>",
        ),
        "sketches",
    )
    blocks, pairs = _block_pairs(sketches)
    links = _verified_links(texts, sketches, blocks, pairs, words, percent)
    roots = connected_components(links)
    worded = sketches.where("n_shingles > 0").select("id", "text_hash", "n_shingles", "node")
    rooted = worded.join(roots, "node", "left").select("id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = rooted.join(named, "root").select("id", "text_hash", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("id", "text_hash", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of every group of near duplicates; rows that repeat an id and a text count as one."""
    groups = near_duplicate_groups(documents, id_column, text_column).groupBy("id", "text_hash")
    groups = groups.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    judged = groups.where("not kept or rows > 1").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "kept")
    text_hash = F.xxhash64(F.coalesce(documents[text_column], F.lit("")))
    same = documents[id_column].eqNullSafe(judged["_id"]) & (text_hash == judged["_hash"])
    single = documents.join(judged, same, "left_anti")
    repeated = documents.join(judged.where("kept"), same, "left_semi").dropDuplicates([id_column, text_column])
    return single.union(repeated)


def _sketcher(words: int, registers: int, band_rows: int):
    bands = registers // band_rows
    weight = np.random.default_rng(5).integers(1, 2**62, band_rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offset = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                elements, first = shingle_sets(part.column("text"), words)
                signed = signatures(elements, first, registers).reshape(-1, bands, band_rows)
                keys = mix((mix(signed) * weight).sum(axis=2) + offset).view(np.int64)
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text_hash"),
                        pa.array(np.diff(first)),
                        _nodes(elements, first),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())),
                    ],
                    ["id", "text_hash", "n_shingles", "node", "bands"],
                )

    return sketch


def _nodes(elements: np.ndarray, first: np.ndarray) -> pa.Array:
    """The class of every text: 16 bytes, equal for texts with equal shingle sets."""
    packed = set_fingerprints(elements, first).tobytes()
    offsets = np.arange(len(first), dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


def _block_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each candidate class's block, and the pairs of blocks that meet in a bucket.

    A class names its fullest bucket, and lives in the fullest one named by any
    class it shares a bucket with, so a large group of similar texts fills few
    blocks.  Classes that hold more shingles than a block may are split by hash.
    """
    classes = sketches.where("n_shingles > 0").select("node", "n_shingles", "bands").dropDuplicates(["node"])
    entries = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"))
    members = materialize(entries.join(shared.where("members > 1"), "bucket"), "buckets")
    fullest = members.groupBy("node").agg(F.max(F.struct("weight", "bucket")).alias("home"))
    drawn = members.join(fullest, "node").groupBy("bucket").agg(F.max("home").alias("home"))
    homes = members.join(drawn, "bucket").groupBy("node").agg(F.max("home").alias("home"), F.max("n_shingles").alias("own"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("own") / BLOCK_SHINGLES).alias("parts"))
    block = F.xxhash64("home.bucket", F.pmod(F.xxhash64("node"), "parts"))
    blocks = materialize(homes.join(parts, "home").select("node", block.alias("block")), "blocks")
    met = materialize(members.join(blocks, "node").select("bucket", "block").distinct(), "meetings")
    other = met.select("bucket", F.col("block").alias("other"))
    return blocks, met.join(other, "bucket").where("block <= other").select("block", "other").distinct()


def _verified_links(
    texts: DataFrame, sketches: DataFrame, blocks: DataFrame, pairs: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links between classes that join separate parts, confirmed on the full shingle sets."""
    chosen = sketches.join(blocks, "node").groupBy("node", "block").agg(F.min(F.struct("id")).alias("row"))
    chosen = chosen.select("node", "block", F.col("row.id").alias("id"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                elements, first = shingle_sets(part.column("text"), words)
                data = pa.py_buffer(elements.tobytes())
                offsets = pa.py_buffer((first * 8).astype(np.int64))
                sets = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, offsets, data]).cast(pa.binary())
                same = pa.compute.equal(part.column("node"), _nodes(elements, first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("block"), part.column("node"), sets], ["block", "node", "elements"]
                ).filter(same)

    matched = texts.join(chosen, texts["id"].eqNullSafe(chosen["id"])).select("text", "node", "block")
    sets = materialize(
        matched.mapInArrow(with_sets, "block long, node binary, elements binary").dropDuplicates(["node"]), "sets"
    )
    sides = pairs.select("block", "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("side"))
    gathered = sides.join(sets.withColumnRenamed("block", "side"), "side")

    def compare(table: pa.Table) -> pa.Table:
        left = table.column("side").to_numpy() == table.column("block").to_numpy()
        nodes = table.column("node").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()]
        rows = np.flatnonzero(left)
        columns = rows if left.all() else np.flatnonzero(~left)
        a, b = _spanning_links(sets, rows, columns, percent)
        return pa.table({"a": pa.array([nodes[i] for i in a], pa.binary()), "b": pa.array([nodes[i] for i in b], pa.binary())})

    return gathered.groupBy("block", "other").applyInArrow(compare, "a binary, b binary")


def _spanning_links(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, percent: int) -> tuple[list, list]:
    """Index pairs of a spanning forest of the similar pairs between ``rows`` and ``columns``."""
    sizes = np.array([len(s) for s in sets])
    common = _common_counts([sets[i] for i in rows], [sets[i] for i in columns])
    union = sizes[rows][:, None] + sizes[columns][None, :] - common
    similar = 100 * common >= percent * union
    near = np.zeros((len(sets), len(sets)), dtype=bool)
    near[np.ix_(rows, columns)] = similar
    near |= near.T
    fresh = near.any(axis=1)
    a: list[int] = []
    b: list[int] = []
    for seed in np.flatnonzero(fresh):
        if not fresh[seed]:
            continue
        fresh[seed] = False
        reached = [seed]
        while reached:
            node = reached.pop()
            new = np.flatnonzero(near[node] & fresh)
            fresh[new] = False
            a += [node] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return a, b


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each left set shares with each right set, in bounded memory."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    every = np.concatenate(left)
    shared = np.intersect1d(every, np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.int64)
    placed = []
    for sets in (left, right):
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(shared, every)
        at[at == len(shared)] = 0
        hit = shared[at] == every if len(shared) else np.zeros(len(every), bool)
        order = np.argsort(at[hit], kind="stable")
        placed.append((at[hit][order], owner[hit][order]))
    for low in range(0, len(shared), _COLUMNS):
        dense = []
        for (at, owner), sets in zip(placed, (left, right), strict=True):
            a, b = np.searchsorted(at, [low, low + _COLUMNS])
            matrix = np.zeros((len(sets), _COLUMNS), np.float32)
            matrix[owner[a:b], at[a:b] - low] = 1
            dense.append(matrix)
        counts += (dense[0] @ dense[1].T).astype(np.int64)
    return counts
