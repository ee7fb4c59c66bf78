"""Quality rules on compression: prose shrinks to a well-known share of its size, junk does not."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.llm.wordhash import SPACED_WORDS, cut_words, text_bytes, text_slices
from aerosonic.session import ship_package

#: Up to how many bytes of text, and how many times smaller prose becomes at least and at most.
#: The longer a text, the more of it repeats, whatever its language.
BANDS = (
    (256, 1.0, 1.9),
    (512, 1.2, 2.0),
    (1024, 1.35, 2.1),
    (2048, 1.5, 2.25),
    (4096, 1.65, 2.4),
    (8192, 1.7, 2.5),
    (32768, 1.75, 2.65),
    (float("inf"), 1.75, 3.2),
)
CHUNK_BYTES = 4096
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 1 << 22

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_RATIOS = "ratio double, odd_chunks long, compressible boolean"


def judge_quality(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fewest_words: int = 50,
    most_repeated_percent: int = 50,
) -> DataFrame:
    """One row per document: ``id``, measures of its text, ``base_failed`` and ``kept``.

    Words are parted by blanks and control characters from tab to carriage
    return.  ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one,
    and ``n_repeat_words`` the words in any three-word window that the text has
    more than once.  ``base_failed`` texts have fewer than ``fewest_words`` words
    or more repeated ones than ``most_repeated_percent``.

    ``ratio`` is the size of the text over its size under zstandard.  A text is
    ``compressible`` like prose, and kept, if its ratio lies in the band of
    :data:`BANDS` for its length and so do those of most of its chunks of
    ``CHUNK_BYTES`` (``odd_chunks`` counts the others).  Null and empty texts have
    zero words and fail; equal texts get equal verdicts, whatever else is in the table.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"id {id_type}, {_MEASURES}, {_RATIOS}")
    repeated = 100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    failed = (F.col("n_words") < fewest_words) | repeated
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("compressible"))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            data, starts = text_bytes(part.column("text"))
            words, first = cut_words(data, starts, SPACED_WORDS[data])
            repeated = _repeated_words(words, first)
            whole = data.tobytes()
            texts = [whole[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            counts = [_characters(text) for text in texts]
            ratios = [_compressed(text, compressor) for text in texts]
            columns = [np.diff(first), *zip(*counts), repeated, *zip(*ratios)]
            arrays = [part.column("id"), *map(pa.array, columns)]
            names = ["id", *(c.split()[0] for c in f"{_MEASURES}, {_RATIOS}".split(", "))]
            yield pa.RecordBatch.from_arrays(arrays, names)


def _characters(text: bytes) -> tuple[int, int, int]:
    """Code points in words, symbols, and lines with a word that equal an earlier one."""
    in_words = text.translate(None, BLANKS)
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(in_words.decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def _repeated_words(words: pa.StringArray, first: np.ndarray, window: int = 3) -> np.ndarray:
    """Per text, how many of its words lie in a window of words that it has more than once."""
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    covered = np.zeros(len(codes), dtype=bool)
    if len(codes) >= window:
        # Windows are numbered by their text, then refined word by word; equal numbers are equal windows.
        number, last = row[: len(codes) - window + 1], len(codes) - window + 1
        for k in range(window):
            number = np.unique(number << 32 | codes[k : last + k], return_inverse=True)[1]
        within = row[:last] == row[window - 1 :]
        again = (np.bincount(number[within], minlength=len(number)) > 1)[number] & within
        for k in range(window):
            covered[k : last + k] |= again
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[first[1:]] - total[first[:-1]]


def _compressed(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, int, bool]:
    """A text's ratio, its chunks outside their band, and whether both speak for prose."""
    ratio = len(text) / len(compressor.compress(text))
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
    odd = sum(not _in_band(len(c), len(c) / len(compressor.compress(c))) for c in chunks)
    return ratio, odd, _in_band(len(text), ratio) and 2 * odd <= len(chunks)


def _in_band(size: int, ratio: float) -> bool:
    _, least, most = BANDS[bisect_left(BANDS, size, key=lambda band: band[0])]
    return least <= ratio <= most
