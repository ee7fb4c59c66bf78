"""Benchmark passages inside training documents, found through an FM-index of each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosonic.llm.fm_index import FMIndex
from aerosonic.llm.wordhash import LETTER_WORDS, hash_words, text_slices
from aerosonic.session import ship_package

#: Document text per index; a longer document has an index of its own.
SHARD_BYTES = 8 << 20
#: Benchmark text gathered at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16 << 20


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    carry: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """One row per document row: its ``carry`` columns, ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as
    a-z.  Every ``window`` consecutive words of an item are searched; an item
    with fewer words is searched whole.  ``spans`` are the merged ranges of word
    numbers [start, end) to remove, ``items`` the sorted ids, as strings, of
    the items found.  Null and empty texts have no words and match nothing,
    repeated items count once, and items without an id are listed as ``null``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))))
    phrases = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).orderBy("item", "text").collect()
        phrases.append(spark.sparkContext.broadcast(_phrases(rows, window)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in text_slices(batch, text_column, SHARD_BYTES):
                words, first = hash_words(shard.column(text_column), LETTER_WORDS)
                covered = np.zeros(len(words) + 1, np.int64)
                found: list[set[str]] = [set() for _ in range(shard.num_rows)]
                for known in phrases:
                    _search_shard(words, first, known.value, covered, found)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(shard.column(c) for c in carry),
                        pa.array(np.diff(first)),
                        _merged_spans(covered, first),
                        pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    ],
                    [*carry, "n_words", "spans", "items"],
                )

    found_types = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    schema = StructType(documents.select(*carry).schema.fields + StructType.fromDDL(found_types).fields)
    return documents.select(*{*carry, text_column}).mapInArrow(search, schema)


def _phrases(rows: list, window: int) -> dict:
    """The vocabulary of some items and, by length, their phrases as word codes."""
    words, first = hash_words(pa.array([r.text for r in rows], pa.string()), LETTER_WORDS)
    vocabulary = np.unique(words)
    codes = np.searchsorted(vocabulary, words) + 1
    by_length: dict[int, tuple[list, list]] = {}
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        length = min(window, b - a)
        if length:
            own = by_length.setdefault(length, ([], []))
            own[0].append(np.lib.stride_tricks.sliding_window_view(codes[a:b], length))
            own[1].append(np.full(b - a - length + 1, row))
    return {
        "vocabulary": vocabulary,
        "items": [r.item for r in rows],
        "phrases": {n: (np.concatenate(p), np.concatenate(i)) for n, (p, i) in by_length.items()},
    }


def _search_shard(
    words: np.ndarray, first: np.ndarray, known: dict, covered: np.ndarray, found: list[set[str]]
) -> None:
    """Add one to ``covered`` where an occurrence starts, take one off where it ends; note its item.

    Only runs of benchmark words long enough for the shortest phrase can hold
    one, so the index is built over those, equal runs once.
    """
    if not known["phrases"] or not len(words):
        return
    vocabulary = known["vocabulary"]
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    codes = np.where(vocabulary[at] == words, at + 1, 0)
    inside = np.zeros(len(codes) + 2, dtype=bool)
    inside[1:-1] = codes > 0
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    cut = np.unique(first[1:-1])
    cut = cut[inside[cut] & inside[cut + 1]]
    bounds = np.sort(np.concatenate([bounds, cut, cut]))
    starts, lengths = bounds[0::2], bounds[1::2] - bounds[0::2]
    enough = lengths >= min(known["phrases"])
    starts, lengths = starts[enough], lengths[enough]
    runs: dict[bytes, list[int]] = {}
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        runs.setdefault(codes[start : start + length].tobytes(), []).append(start)
    if not runs:
        return
    distinct = [np.frombuffer(run, codes.dtype) for run in runs]
    text = np.concatenate([part for run in distinct for part in (run, np.zeros(1, codes.dtype))])
    begin = np.concatenate([[0], np.cumsum([len(run) + 1 for run in distinct])])
    index = FMIndex(text, len(vocabulary))
    places = list(runs.values())
    times = np.array([len(p) for p in places])
    all_places = np.concatenate([np.array(p) for p in places])
    place_first = np.concatenate([[0], np.cumsum(times)])
    for length, (phrases, items) in known["phrases"].items():
        phrase, position = index.find(phrases)
        run = np.searchsorted(begin, position, side="right") - 1
        repeat = times[run]
        copy = np.arange(repeat.sum()) - np.repeat(np.concatenate([[0], np.cumsum(repeat)])[:-1], repeat)
        start = all_places[np.repeat(place_first[run], repeat) + copy] + np.repeat(position - begin[run], repeat)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + length, -1)
        row = np.searchsorted(first, start, side="right") - 1
        for r, i in np.unique(np.stack([row, np.repeat(items[phrase], repeat)]), axis=1).T.tolist():
            found[r].add(known["items"][i])


def _merged_spans(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each row's covered word ranges; ranges that touch are one."""
    hit = np.zeros(len(covered) + 1, dtype=bool)
    hit[1:-1] = np.cumsum(covered[:-1]) > 0
    bounds = np.flatnonzero(hit[1:] != hit[:-1])
    cut = np.unique(first[1:-1])
    cut = cut[hit[cut] & hit[cut + 1]]
    bounds = np.sort(np.concatenate([bounds, cut, cut]))
    start, end = bounds[0::2], bounds[1::2]
    row = np.searchsorted(first, start, side="right") - 1
    offsets = np.searchsorted(row, np.arange(len(first))).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - first[row])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)
