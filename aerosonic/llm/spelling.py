"""Groups of spelling variants: words one edit apart, met while walking a trie level by level.

The trie is a table of its nodes.  States (word, position, node, edits)
without an edit stand at their own word's nodes; those that spent their edit form
a frontier, which is joined with one level of the table after the other until it
reaches the ends of other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosonic.llm.wordhash import cut_words, text_bytes, text_slices
from aerosonic.session import materialize, ship_package

#: ASCII letters among all bytes, and every byte with A-Z lowered.
ASCII_LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32
#: First byte of the letters from À to ÿ in UTF-8.
ACCENTED = 0xC3
#: Bytes of text whose words are cut out at once.
SLICE_BYTES = 1 << 22
#: Closes every word in the trie.  Words consist of letters and never hold it.
END = "$"
#: Longer runs are no words of a language; a trie of them would be as deep as they are long.
TRIE_LETTERS = 48


def words_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of letters (A-Z, a-z, À to ÿ) in every text, A-Z lowered: rows (``id``, ``word``), repeats kept.

    Null and empty texts have no words.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_letter_runs, f"id {id_type}, word string")


def _letter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            data, starts = text_bytes(part.column("text"))
            accented = data == ACCENTED
            letters = ASCII_LETTERS[data] | accented
            letters[1:] |= accented[:-1]
            words, first = cut_words(LOWERED[data], starts, letters)
            ids = part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(first))))
            yield pa.RecordBatch.from_arrays([ids, words], ["id", "word"])


def spelling_groups(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every frequent word with the commoner spelling it is probably a variant of.

    ``words`` has one row per occurrence, in a column ``word``; nulls are left
    out.  Words of at least ``min_letters`` code points and ``min_count``
    occurrences (``n``) take part.  Two are near if inserting, deleting or
    replacing one code point turns one into the other.  ``form`` is the near
    word with the largest count (the first in code-point order where counts
    tie) if that is at least ``times`` times the word's own, else null;
    ``root`` is where following the forms ends, the word itself if it has none.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counted = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    # One condition on both, so that it is tested per word and not per occurrence.
    frequent = F.when(F.col("n") >= min_count, F.char_length("word")) >= min_letters
    counted = materialize(counted.where(frequent), "spelling-words")
    pairs = _near_words(counted.where(F.char_length("word") <= TRIE_LETTERS)).union(
        _near_long_words(counted.where(F.char_length("word") >= TRIE_LETTERS))
    )
    near = pairs.distinct().join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("first")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), first)
    judged = counted.join(best, "word", "left").withColumn("form_n", -F.col("first.rank"))
    fits = F.col("form_n") >= times * F.col("n")
    judged = judged.select(
        "word",
        F.when(fits, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("form_n")).alias("form_n"),
    )
    judged = materialize(judged, "spelling-forms")
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _near_words(counted: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) one edit apart, each in both directions.

    One edit leaves the first or the last half of a word as it is.  So words are
    read forwards and backwards, and each reading branches off from the node of
    its intact half onwards, where few branches are left.
    """
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    readings = F.array(*(
        F.struct(F.lit(way).alias("way"), F.concat(letters, F.lit(END)).alias("letters"), start.alias("start"))
        for way, letters, start in ((">", F.col("word"), half), ("<", F.reverse("word"), size - half))
    ))
    read = counted.select(F.floor((size - 1) / 2).cast("int").alias("least"), size.alias("size"), F.inline(readings))
    visits = read.select("way", "letters", "start", "size", F.explode(F.sequence("least", "size")).alias("depth"))
    node = F.concat("way", F.substring(F.col("letters"), F.lit(1), F.col("depth"))).alias("node")
    visits = materialize(visits.select("letters", "start", "depth", node, F.col("depth").alias("position")), "spelling-visits")
    # An edge knows the letter after its own, so that branches without hope are never taken.
    edges = visits.select("depth", "node", _letter(0).alias("letter"), _letter(1).alias("then")).distinct()
    edges = materialize(edges, "spelling-trie")

    states = materialize(_edited(visits.where("depth >= start"), edges), "spelling-frontier")
    depths = edges.agg(F.min("depth"), F.max("depth")).first()
    done = F.col("node").endswith(END)
    found, alive = [states.where(done).select("letters", "position", "node")], None
    for depth in range(depths[0], depths[1] + 1) if depths[0] is not None else ():
        frontier = states.where(~done & (F.col("depth") == depth)).select("letters", "position", "node")
        frontier = frontier.union(alive) if alive is not None else frontier
        frontier = frontier.withColumns({"letter": _letter(0), "then": _letter(1)})
        level = edges.where(F.col("depth") == depth).select("node", "letter", "then")
        onward = frontier.join(level, ["node", "letter", "then"], "left_semi")
        onward = onward.select("letters", F.col("position") + 1, F.concat("node", "letter").alias("node"))
        onward = materialize(onward.toDF("letters", "position", "node"), "spelling-frontier")
        found.append(onward.where(done))
        alive = onward.where(~done)
    length = F.char_length("node")
    spelt = [F.substring(F.col("letters"), F.lit(1), F.char_length("letters") - 1), F.substring(F.col("node"), F.lit(2), length - 2)]
    word, near = (F.when(F.col("node").startswith("<"), F.reverse(c)).otherwise(c) for c in spelt)
    return reduce(DataFrame.union, found).select(word.alias("word"), near.alias("near"))


def _letter(offset: int) -> Column:
    """The letter of a state's word ``offset`` places after its position; empty beyond the end."""
    return F.substring(F.col("letters"), F.col("position") + (offset + 1), F.lit(1))


def _edited(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edit away from unedited ones, one level further down.

    Among equal neighbouring letters only the last one is edited, as the others give the same word.
    """
    letters = {"at": _letter(0), "after": _letter(1), "later": _letter(2)}
    states = states.withColumns(letters).drop("start", "depth")
    taken, then, at = F.col("letter"), F.col("then"), F.col("at")
    inside, other = at != END, taken != at
    replaced = inside & other & (then == F.col("after"))
    inserted = other & (then == at)
    deleted = inside & other & (taken == F.col("after")) & (then == F.col("later"))
    moves = F.array(F.when(replaced, 1), F.when(inserted, 0), F.when(deleted, 2))
    met = states.join(edges, "node").where(replaced | inserted | deleted)
    moved = met.select("letters", "depth", "node", "letter", "position", F.explode(F.array_compact(moves)).alias("places"))
    return moved.select(
        "letters", (F.col("position") + F.col("places")).alias("position"),
        F.concat("node", "letter").alias("node"), (F.col("depth") + 1).alias("depth"),
    )


def _near_long_words(counted: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of long runs one edit apart, by the hash of each run without one letter.

    Runs that differ in one letter agree once it is left out, at the same place
    in both; at most as many as there are letters share such a hash and place.
    """
    ship_package(counted.sparkSession)
    named = counted.select(F.xxhash64("word").alias("id"), "word")
    keys = materialize(named.mapInArrow(_shortened, "id long, hash long, letters int, place int"), "spelling-long-runs")
    other = keys.select(F.col("id").alias("other"), "hash", "letters", F.col("place").alias("at"))
    same = keys.where("place >= 0").join(other, ["hash", "letters"]).where("id != other AND (place = at OR at = -1)")
    both = same.select("id", "other").union(same.select("other", "id")).distinct()
    texts = named.select(F.col("id").alias("other"), F.col("word").alias("near"))
    pairs = both.join(named, "id").join(texts, "other")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


_BASE = 0x9E3779B97F4A7C15


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every run (place -1) and of the run without each of its letters."""
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    for batch in batches:
        for name, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            powers = np.full(len(codes), _BASE, np.uint64)
            powers[0] = 1
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) ** 3 * np.multiply.accumulate(powers))])
            hashes = np.append(total[:-1] + (total[-1] - total[1:]) * inverse, total[-1]).view(np.int64)
            places = np.append(np.arange(len(codes)), -1).astype(np.int32)
            letters = np.where(places < 0, len(codes), len(codes) - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), name)), pa.array(hashes), pa.array(letters), pa.array(places)],
                ["id", "hash", "letters", "place"],
            )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow every word's form to the last one; each pass doubles the way followed."""
    roots = forms
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")
