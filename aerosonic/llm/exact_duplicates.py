"""Exact duplicates up to blanks: composable polynomial fingerprints, then chunkwise comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.llm.wordhash import SPACED_WORDS, text_bytes, text_slices
from aerosonic.session import materialize, ship_package

SLICE_BYTES = 4 << 20
#: Bytes hashed as one chunk; chunk hashes combine by shifting with the base to the power of the length.
CHUNK = 4096
#: Characters compared at a time.
COMPARED = 65536
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_BLANKS = " \t\n\x0b\x0c\r"


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after dropping ASCII blanks (space and tab
    to carriage return).  Of equal texts the one with most characters stays,
    then the one with the smallest id (null ids last).  Null counts as empty; all
    empty texts are equal.  Rows that repeat an id and a text stay or go together.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = materialize(
        texts.mapInArrow(_fingerprint, f"id {id_type}, chars long, size long, high long, low long, text_sha256 string"),
        "fingerprints",
    )
    key = ["size", "high", "low"]
    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"))).alias("best")
    groups = prints.groupBy(key).agg(best, F.count("*").alias("group_size"))
    unequal = _unequal(texts, prints, groups.where("group_size > 1"), key)
    # Rows whose fingerprint met another text are told apart by their digest.
    marked = prints.join(unequal, [prints.text_sha256 == unequal.other_sha256], "left")
    marked = marked.select("id", "chars", *key, "text_sha256", "other_sha256")
    groups = marked.groupBy(*key, "other_sha256").agg(best, F.count("*").alias("group_size"))
    groups = groups.select(
        *(F.col(c).alias(f"g_{c}") for c in (*key, "other_sha256")), "group_size", (-F.col("best.col1")).alias("most"),
        F.col("best.id").alias("keep_id"),
    )
    same = [marked[c].eqNullSafe(groups[f"g_{c}"]) for c in (*key, "other_sha256")]
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("most"))
    return marked.join(groups, same).select("id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def _unequal(texts: DataFrame, prints: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Digests of texts that share a fingerprint with the text that stays, yet differ from it in a chunk."""
    members = prints.join(groups, key).select(
        *key, "id", "text_sha256", F.col("id").eqNullSafe(F.col("best.id")).alias("first")
    )
    members = members.dropDuplicates(["id", "text_sha256"]).withColumnRenamed("id", "member")
    bare = F.translate("text", _BLANKS, "")
    chunk = F.explode(F.sequence(F.lit(0), F.floor(F.length("bare") / COMPARED).cast("int"))).alias("chunk")
    pieces = (
        texts.join(members, texts["id"].eqNullSafe(members["member"]))
        .select(*key, "text_sha256", "first", bare.alias("bare"))
        .select("*", chunk)
        .select(*key, "text_sha256", "first", "chunk", F.substring("bare", F.col("chunk") * COMPARED + 1, F.lit(COMPARED)).alias("piece"))
    )
    stays = pieces.where("first").groupBy(*key, "chunk").agg(F.min("piece").alias("expected"))
    differing = pieces.where("not first").join(stays, [*key, "chunk"], "left").where("not (piece <=> expected)")
    return differing.select(F.col("text_sha256").alias("other_sha256")).distinct()


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunk_fingerprints(data: np.ndarray, starts: np.ndarray, base: int) -> np.ndarray:
    """The polynomial fingerprint of every row's bytes, combined from hashes of its chunks."""
    sizes = np.diff(starts)
    chunks = -(-sizes // CHUNK)
    first = np.concatenate([[0], np.cumsum(chunks)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], chunks)
    chunk_start = np.repeat(starts[:-1], chunks) + number * CHUNK
    out = np.zeros(len(sizes), np.uint64)
    if not len(chunk_start):
        return out
    lengths = np.diff(np.append(chunk_start, starts[-1]))
    place = np.arange(len(data)) - np.repeat(chunk_start, lengths)
    hashes = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _powers(base, CHUNK)[place], chunk_start)
    hashes *= _powers(pow(base, CHUNK, 2**64), int(chunks.max()))[number]
    full = chunks > 0
    out[full] = np.add.reduceat(hashes, first[:-1][full])
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            data, starts = text_bytes(part.column("text"))
            solid = SPACED_WORDS[data]
            position = np.concatenate([[0], np.cumsum(solid)])
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            bare, own = data[solid], position[starts]
            view = memoryview(bare)
            digests = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True)]
            high, low = (pa.array(chunk_fingerprints(bare, own, base).view(np.int64)) for base in _BASES)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(characters[starts])), pa.array(np.diff(own)), high, low, pa.array(digests, pa.string())],
                ["id", "chars", "size", "high", "low", "text_sha256"],
            )
