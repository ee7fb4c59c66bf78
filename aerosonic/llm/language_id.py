"""Language identification by cross-parsing against suffix automata of labelled text.

A text is parsed from left to right into the longest phrases that occur in a
language's sample; text in that language needs few phrases.  The automata are
flattened to one transition table, and many text segments take each step
together, so the parsing is array arithmetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosonic.llm.wordhash import text_bytes, text_slices
from aerosonic.session import ship_package

UNDETERMINED = "und"
SLICE_BYTES = 1 << 20
#: Characters parsed in one go; a longer text is parsed in several segments and their phrases add up.
SEGMENT = 256
_TOP = 0x32400


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    table = np.zeros(_TOP, np.int32)
    for point in range(_TOP):
        if not 0xD800 <= point < 0xE000 and chr(point).isalpha():
            table[point] = min(ord(chr(point).lower()[0]), _TOP - 1)
    return table


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a code sequence; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        back = last
        while back != -1 and code not in moves[back]:
            moves[back][code] = state
            back = link[back]
        if back != -1:
            reached = moves[back][code]
            if length[reached] == length[back] + 1:
                link[state] = reached
            else:
                clone = len(moves)
                moves.append(dict(moves[reached]))
                length.append(length[back] + 1)
                link.append(link[reached])
                while back != -1 and moves[back].get(code) == reached:
                    moves[back][code] = clone
                    back = link[back]
                link[reached] = link[state] = clone
        last = state
    return moves


class LanguageModel:
    """Suffix automata of one text sample per language.

    A transition stores the next state's row and, in the lowest bit, whether
    the phrase had to end before this character.  The ``alphabet`` commonest letters
    of all samples have codes of their own and all others share one, which blurs
    scripts of many signs.
    """

    def __init__(self, samples: dict[str, str], alphabet: int = 250) -> None:
        self.languages = sorted(samples)
        points = {lang: _points(samples[lang]) for lang in self.languages}
        common = Counter(p for own in points.values() for p in own[own > 0].tolist()).most_common(alphabet)
        letters = sorted(p for p, _ in common)
        self.width = len(letters) + 2
        self.codes = np.where(_letters() > 0, len(letters) + 1, 0).astype(np.int16)
        known = np.searchsorted(letters, _letters()).clip(max=max(len(letters) - 1, 0))
        matched = (_letters() > 0) & (np.array(letters or [-1])[known] == _letters())
        self.codes[matched] = known[matched] + 1
        tables, self.starts = [], []
        rows = 0
        for lang in self.languages:
            moves = _automaton([c for c in _squeezed(self.codes[_points(samples[lang], False)]).tolist()])
            table = np.full((len(moves), self.width), -1, np.int64)
            for state, own in enumerate(moves):
                table[state, list(own)] = list(own.values())
            again = np.where(table[0] >= 0, table[0], 0)
            table = np.where(table >= 0, (table + rows) * self.width * 2, (again + rows) * self.width * 2 + 1)
            tables.append(table.astype(np.int32))
            self.starts.append(rows * self.width)
            rows += len(moves)
        self.moves = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Phrases each text (row) needs per language (column)."""
        sizes = np.diff(first)
        segments = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), segments)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
        start = first[owner] + number * SEGMENT
        length = np.minimum(first[owner + 1] - start, SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        state = np.tile(np.array(self.starts, np.int32)[:, None], (1, len(start)))
        count = np.zeros((len(self.starts), len(start)), np.int32)
        live = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
        for step in range(SEGMENT):
            n = live[step]
            if not n:
                break
            move = self.moves[state[:, :n] + codes[start[:n] + step]]
            count[:, :n] += move & 1
            state[:, :n] = move >> 1
        total = np.zeros((len(sizes), len(self.starts)), np.int64)
        for k in range(len(self.starts)):
            total[:, k] = np.bincount(owner, count[k], minlength=len(sizes))
        return total + (sizes > 0)[:, None]


def _points(text: str, lower: bool = True) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).clip(max=_TOP - 1).astype(np.int64)
    return _letters()[points] if lower else points


def _squeezed(codes: np.ndarray) -> np.ndarray:
    """Runs of non-letters count as one blank."""
    return codes[_kept(codes)]


def _kept(codes: np.ndarray) -> np.ndarray:
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return keep


def fit_language_model(
    labelled: DataFrame, id_column: str = "doc_id", texts: int = 100, characters: int = 300
) -> LanguageModel:
    """Fit on a bounded sample of rows with a ``text`` and a ``lang``.

    Per language, ``texts`` rows chosen by a hash of their id give up to
    ``characters`` characters each, from a place chosen by the same hash.
    Rows without text or language are ignored.
    """
    draw = F.xxhash64(F.lit(17), F.col(id_column))
    place = F.pmod(draw, F.greatest(F.length("text") - characters, F.lit(1))).cast("int") + 1
    pieces = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", draw.alias("draw"), F.substring("text", place, F.lit(characters)).alias("piece")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))
    rows = pieces.withColumn("rank", rank).where(F.col("rank") <= texts).orderBy("lang", "rank").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.piece)
    return LanguageModel({lang: "\n".join(own) for lang, own in samples.items()})


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """One row per document row: its ``carry`` columns, ``lang_pred``, ``score`` and ``phrase_rate``.

    ``lang_pred`` is the language that needs fewest phrases per character (ties:
    the first by name), ``und`` for null texts, texts without a letter, or a
    model without languages.  ``score`` (0 to 1) is its weight against the other
    languages; ``phrase_rate`` its phrases per character, high for text in no
    known language.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    added = "lang_pred string, score double, phrase_rate double"
    schema = StructType(documents.select(*carry).schema.fields + StructType.fromDDL(added).fields)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                names, score, rate = _judge(model, part.column(text_column))
                columns = [*(part.column(c) for c in carry), pa.array(names, pa.string()), pa.array(score), pa.array(rate)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.select(*{*carry, text_column}).mapInArrow(identify, schema)


def _judge(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    data, starts = text_bytes(texts)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = model.codes[np.minimum(points, _TOP - 1)]
    letters = np.concatenate([[0], np.cumsum(codes > 0)])[begins]
    keep = _kept(codes)
    first = np.concatenate([[0], np.cumsum(keep)])[begins]
    count = len(texts)
    if not model.languages:
        return [UNDETERMINED] * count, np.zeros(count), np.ones(count)
    rates = model.phrases(codes[keep].astype(np.int32), first) / np.maximum(np.diff(first), 1)[:, None]
    best = rates.argmin(axis=1)
    least = rates.min(axis=1)
    weight = np.exp(-30 * (rates / np.maximum(least, 1e-9)[:, None] - 1))
    known = np.diff(letters) > 0
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist(), strict=True)]
    return names, np.where(known, 1 / weight.sum(axis=1), 0.0), np.where(known, least, 1.0)
