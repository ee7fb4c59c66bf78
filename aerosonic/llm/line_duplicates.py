"""Fuzzy duplicate lines: character-shingle MinHash, banding, exact Jaccard, union-find.

A shingle is eight bytes of a line and one begins at every byte, so every part of a
line counts alike in any script, with or without blanks.  Lines that share a band
are gathered into blocks and compared there on their whole shingle sets; only the
links that join separate groups leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.llm.components import connected_components
from aerosonic.llm.near_duplicates import _block_pairs
from aerosonic.llm.wordhash import mix, text_bytes, text_slices
from aerosonic.session import bounded_broadcast, materialize, passing_tables, ship_package

#: A shingle's length in bytes of UTF-8: eight ASCII characters, or between two and three ideographs.
SHINGLE_BYTES = 8
#: Text handled at once by a task.
SLICE_BYTES = 1 << 19
#: Bucket keys that may be sent to every executor; more are joined by a shuffle.
SENT_KEYS = 2_000_000
#: What a line weighs in a block beside its shingles; bounds the lines of a block.
LINE_WEIGHT = 64
#: Text (and weight of lines) that small blocks hold when put together.
PACKED_BYTES = 1 << 16
#: Shingles of more lines than this are counted by a matrix product, the others pair by pair.
FEW_LINES = 32


def duplicate_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 80,
    bands: int = 8,
    band_rows: int = 3,
) -> DataFrame:
    """The repeated lines: one row (``id``, ``text_hash``, ``line_no``) per line to drop.

    Lines (split at line feeds, A-Z and other capitals lowered) are linked when
    at least ``percent`` per cent of their distinct shingles are common.  Of
    every connected group the first line stays: smallest id (null first), then
    text hash, then position.  Lines of any length take part; blank ones are left
    alone, since they only part paragraphs.  Null and empty texts have no lines to
    drop; rows that repeat an id and a text lose the same lines.
    """
    ship_package(documents.sparkSession)
    # Only the groups are read later; the larger tables behind them go at once.
    with passing_tables(documents.sparkSession):
        group = _line_groups(_lines(documents, id_column, text_column), percent, bands, band_rows)
    place = F.struct("id", "text_hash", "line_no")
    first = group.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return group.join(first, "root").where(~place.eqNullSafe(F.col("first"))).select("id", "text_hash", "line_no").distinct()


def _line_groups(lines: DataFrame, percent: int, bands: int, band_rows: int) -> DataFrame:
    """Every line with the ``root`` that it shares with all lines linked to it."""
    id_type = lines.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_hash long, line_no int, node long, n_shingles long, bands array<long>"
    signed = materialize(lines.mapInArrow(_signer(bands, band_rows), schema), "line-bands")
    entries = signed.select("node", F.explode("bands").alias("bucket"))
    # Most lines share no bucket with a different one and go no further.
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = bounded_broadcast(materialize(shared.where("low < high").select("bucket"), "line-shared"), SENT_KEYS)
    candidates = materialize(entries.join(shared, "bucket").select("node").distinct(), "line-candidates")
    met = signed.select("node", "n_shingles", "bands").join(candidates, "node", "left_semi")
    blocks, pairs = _block_pairs(met)
    texts = lines.select(F.col("key").alias("node"), "line").join(bounded_broadcast(blocks, SENT_KEYS), "node")
    texts = materialize(texts.groupBy("node", "block").agg(F.min("line").alias("line")), "line-texts")
    texts, pairs = _packed(texts, pairs)
    sides = pairs.select("block", "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("side"))
    gathered = sides.join(texts.withColumnRenamed("block", "side"), "side")

    def compare(table: pa.Table) -> pa.Table:
        left = table.column("side").to_numpy() == table.column("block").to_numpy()
        nodes = table.column("node").to_numpy()
        a, b = _spanning_links(table.column("line").combine_chunks(), left, percent)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    roots = connected_components(gathered.groupBy("block", "other").applyInArrow(compare, "a long, b long"))
    group = signed.select("id", "text_hash", "line_no", "node").join(roots, "node", "left")
    group = group.select("id", "text_hash", "line_no", F.coalesce("root", "node").alias("root"))
    return materialize(group, "line-groups", keep=True)


def _packed(texts: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put small blocks that meet no other together, as most hold a few lines and every comparison has its price."""
    pairs = materialize(pairs, "line-pairs")
    apart = pairs.where("block != other").select(F.explode(F.array("block", "other")).alias("block"), F.lit(True).alias("meets")).distinct()
    weight = F.sum(F.octet_length("line") + LINE_WEIGHT).alias("weight")
    sizes = texts.groupBy("block").agg(weight).join(apart, "block", "left")
    small = (F.col("weight") < PACKED_BYTES // 8) & F.col("meets").isNull()
    packs = -(-(sizes.where(small).agg(F.sum("weight")).first()[0] or 1) // PACKED_BYTES)
    pack = F.when(small, F.xxhash64(F.lit("pack"), F.pmod("block", F.lit(packs)))).otherwise(F.col("block"))
    packs = materialize(sizes.select("block", pack.alias("pack")), "line-packs")
    texts = texts.join(packs, "block").select("node", F.col("pack").alias("block"), "line")
    ends = pairs.join(packs, "block").join(packs.toDF("other", "other_pack"), "other")
    ends = ends.select(F.least("pack", "other_pack").alias("block"), F.greatest("pack", "other_pack").alias("other"))
    return texts, ends.distinct()


def _lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    # The text is hashed below the explode, once per document and not once per line.
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    rows = texts.select("id", "text_hash", F.posexplode(F.split("text", "\n")))
    line = F.lower("col")
    return rows.where(F.col("col").rlike(r"[^\s\p{Z}]")).select(
        "id", "text_hash", F.col("pos").alias("line_no"), line.alias("line"), F.xxhash64(line).alias("key")
    )


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every line as numbers, in order, and each line's first index.

    A line shorter than a shingle is its own only one.
    """
    data, starts = text_bytes(lines)
    padded = np.concatenate([data, np.zeros(2 * SHINGLE_BYTES, np.uint8)])
    every = np.empty(len(data), np.uint64)
    for shift in range(min(SHINGLE_BYTES, len(data))):
        wanted = len(every[shift::SHINGLE_BYTES])
        every[shift::SHINGLE_BYTES] = padded[shift : shift + wanted * SHINGLE_BYTES].view(np.uint64)
    sizes = np.diff(starts)
    counts = np.maximum(sizes - (SHINGLE_BYTES - 1), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    short = np.flatnonzero(sizes < SHINGLE_BYTES)
    every[starts[short]] &= (np.uint64(1) << (8 * sizes[short]).astype(np.uint64)) - np.uint64(1)
    return every[np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], counts)], first


def _signer(bands: int, band_rows: int):
    draw = np.random.default_rng(41)
    orders = draw.integers(0, 2**31, bands * band_rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    weight = draw.integers(0, 2**62, band_rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    number = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "line", SLICE_BYTES):
                shingles, first = _shingles(part.column("line"))
                ranks = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
                least = [np.minimum.reduceat(ranks * order, first[:-1]) for order in orders]
                signature = mix(np.stack(least, axis=1).astype(np.uint64)).reshape(-1, bands, band_rows)
                keys = mix((signature * weight).sum(axis=2) + number).view(np.int64)
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands)
                own = [part.column(c) for c in ("id", "text_hash", "line_no", "key")]
                size = pa.array(np.diff(first) + LINE_WEIGHT)
                yield pa.RecordBatch.from_arrays(
                    [*own, size, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                    ["id", "text_hash", "line_no", "node", "n_shingles", "bands"],
                )

    return sign


def _spanning_links(lines: pa.Array, left: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Index pairs of a spanning forest of the similar pairs between ``left`` lines and the others, or among all if all are left."""
    shingles, first = _shingles(lines)
    owner = np.repeat(np.arange(len(lines)), np.diff(first))
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=len(lines))
    common = _common_counts(shingles, owner, len(lines))
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if not left.all():
        near &= left[:, None] != left[None, :]
    fresh = np.ones(len(lines), dtype=bool)
    a: list[int] = []
    b: list[int] = []
    for seed in range(len(lines)):
        reached = [seed] if fresh[seed] else []
        fresh[seed] = False
        while reached:
            node = reached.pop()
            found = np.flatnonzero(near[node] & fresh)
            fresh[found] = False
            a += [node] * len(found)
            b += found.tolist()
            reached += found.tolist()
    return a, b


def _common_counts(shingles: np.ndarray, owner: np.ndarray, lines: int) -> np.ndarray:
    """How many distinct shingles every two lines share; the input is sorted by shingle."""
    number = np.cumsum(np.concatenate([[0], shingles[1:] != shingles[:-1]])) if len(shingles) else np.zeros(0, np.int64)
    held = np.bincount(number)[number] if len(number) else number
    many = held > FEW_LINES
    column = np.unique(number[many], return_inverse=True)[1]
    matrix = np.zeros((lines, int(column.max(initial=-1)) + 1), np.float32)
    matrix[owner[many], column] = 1
    common = (matrix @ matrix.T).astype(np.int32)
    few = (held > 1) & ~many
    number, owner = number[few], owner[few]
    pairs = [np.zeros(0, np.int64)]
    for apart in range(1, FEW_LINES):
        same = number[apart:] == number[:-apart]
        if not same.any():
            break
        pairs.append(owner[:-apart][same] * lines + owner[apart:][same])
    counted = np.bincount(np.concatenate(pairs), minlength=lines * lines).reshape(lines, lines)
    return common + counted + counted.T


def without_duplicate_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated lines cut out of the text, plus ``lines_removed``.

    Other columns, null texts and the order of the remaining lines are kept.
    An existing column ``lines_removed`` is replaced.
    """
    dropped = duplicate_lines(documents, id_column, text_column).groupBy("id", "text_hash")
    dropped = dropped.agg(F.collect_set("line_no").alias("numbers"))
    dropped = dropped.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "numbers")
    text = documents[text_column]
    same = documents[id_column].eqNullSafe(dropped["_id"]) & (F.xxhash64(text) == dropped["_hash"])
    joined = documents.drop("lines_removed").join(dropped, same, "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("numbers", i))
    clean = F.when(F.col("numbers").isNull(), text).otherwise(F.array_join(kept, "\n")).alias(text_column)
    columns = [clean if c == text_column else documents[c] for c in documents.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("numbers"), F.lit(0)).cast("long").alias("lines_removed"))
