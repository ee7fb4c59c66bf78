"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.llm.wordhash import LETTER_WORDS, hash_words, text_bytes, text_slices
from aerosonic.session import materialize, ship_package

SLICE_BYTES = 1 << 20
#: Common insults, the start of the lexicon; the rest is learnt from labelled texts.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "scum", "loser", "trash", "pathetic", "worthless", "disgusting",
    "idioten", "dummkopf", "arschloch", "abschaum", "imbécile", "connard", "ordure", "imbécil", "estúpido", "basura",
)
#: Words that address the reader.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton", "vous", "votre", "tú", "ti", "usted", "vosotros")
FEATURES = ("any_hit", "hits", "hit_rate", "distinct_hits", "near_you", "you_rate", "capitals", "shouted", "punctuation", "bangs", "obfuscated", "log_words")
NEAR = 5


def _hashes(words: list[str]) -> np.ndarray:
    hashes, first = hash_words(pa.array(words, pa.string()), LETTER_WORDS)
    return np.unique(hashes[first[:-1][np.diff(first) > 0]])


def learn_lexicon(labelled: DataFrame, smallest_share: float = 0.004, odds: float = 8.0) -> list[str]:
    """Words that mark toxic texts, from rows with ``text`` and ``toxic``, beside the stated insults.

    A word counts once per text.  It is taken when at least ``smallest_share`` of
    the toxic texts hold it (and at least five) and its smoothed odds are ``odds`` times the clean ones'.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    by_class = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = by_class.get(1, 0), by_class.get(0, 0)
    counts = labelled.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    taken = counts.where((F.col("t") >= max(5, smallest_share * toxic)) & (ratio >= odds))
    # The share bounds how many words there can be: a text holds few of them.
    return sorted({r.word for r in taken.select("word").collect()} | set(INSULTS))


def toxicity_features(texts: DataFrame, lexicon: list[str]) -> DataFrame:
    """One row per row of ``texts`` (``id``, ``text``): ``id`` and the dense FEATURES of the whole text."""
    ship_package(texts.sparkSession)
    id_type = texts.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, you = _hashes(lexicon), _hashes(list(SECOND_PERSON))
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                columns = _features(part.column("text"), bad, you)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, columns)], ["id", *FEATURES])

    return texts.mapInArrow(measure, f"id {id_type}, " + ", ".join(f"{name} double" for name in FEATURES))


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def _features(texts: pa.Array, bad: np.ndarray, you: np.ndarray) -> list[np.ndarray]:
    data, starts = text_bytes(texts)
    words, first = hash_words(texts, LETTER_WORDS)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]).astype(float)

    hit, addressed = _member(words, bad), _member(words, you)
    where = np.flatnonzero(hit)
    row = np.searchsorted(first, where, side="right") - 1
    seen = np.concatenate([[0], np.cumsum(addressed)])
    low, high = np.maximum(where - NEAR, first[row]), np.minimum(where + NEAR + 1, first[row + 1])
    near = np.bincount(row, seen[high] > seen[low], minlength=len(texts)).astype(float)
    kinds = np.unique(np.stack([row.astype(np.uint64), words[where]]), axis=1)[0].astype(np.int64)
    distinct = np.bincount(kinds, minlength=len(texts)).astype(float)
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    letter = upper | lower | (data >= 128)
    solid = data > 32
    mark = solid & ~letter & ~((data >= 48) & (data <= 57)) & (data < 127)
    inner = np.zeros(len(data), dtype=bool)
    # A digit or sign between two letters, as in "st*pid" or "l0ser"; hyphens and apostrophes are ordinary.
    if len(data) > 2:
        inner[1:-1] = letter[:-2] & letter[2:] & solid[1:-1] & ~letter[1:-1] & (data[1:-1] != 45) & (data[1:-1] != 39)
    shouted = np.zeros(len(data), dtype=bool)
    shouted[1:] = upper[1:] & upper[:-1]
    count = np.diff(first).astype(float)
    hits, characters = per_row(hit, first), np.maximum(per_row(solid, starts), 1)
    some = np.maximum(count, 1)
    return [
        (hits > 0).astype(float), hits, hits / some, distinct, near, per_row(addressed, first) / some,
        per_row(upper, starts) / characters, per_row(shouted, starts) / characters, per_row(mark, starts) / characters,
        per_row(data == 33, starts) / characters, per_row(inner, starts) / some, np.log1p(count),
    ]


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 5000,
    threshold: float = 0.7,
) -> DataFrame:
    """One row per document row: ``id``, ``score`` (0 to 1) and ``predicted`` (score at least ``threshold``).

    ``labels`` holds the rows to learn from (``id_column``, ``toxic`` 0 or 1);
    others are ignored, and an id labelled twice with different values is toxic.
    The lexicon is learnt from at most ``sample_rows`` texts of each class, chosen by a hash of the id;
    four fifths of all labelled rows fit the trees and the rest calibrate them; where these are too
    few to hold both classes, all rows do both.
    Null and empty texts have all features 0.  With no label of one class every score is 0.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64(F.lit(3), "id"), "id"))
    chosen = known.withColumn("rank", rank).where(F.col("rank") <= sample_rows).drop("rank")
    sample = materialize(texts.join(F.broadcast(chosen), "id"), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return texts.select("id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    features = materialize(toxicity_features(texts, learn_lexicon(sample)), "toxicity-features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    labelled = materialize(assembled.join(known, "id").select("id", "features", "toxic"), "toxicity-training")
    fold = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(5))
    training, held_back = labelled.where(fold > 0), labelled.where(fold == 0)
    if min(part.select("toxic").distinct().count() for part in (training, held_back)) < 2:
        training = held_back = labelled
    trees = GBTClassifier(
        labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=7, predictionCol="tree_class"
    ).fit(training)
    calibrated = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic", predictionCol="score").fit(
        trees.transform(held_back).select("probability", F.col("toxic").cast("double"))
    )
    scored = calibrated.transform(trees.transform(assembled))
    return scored.select("id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
