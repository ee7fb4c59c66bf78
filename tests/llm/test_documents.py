"""Document operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from aerosonic.llm.decontamination import find_benchmark_passages
from aerosonic.llm.exact_duplicates import exact_duplicates
from aerosonic.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from aerosonic.llm.line_duplicates import without_duplicate_lines
from aerosonic.llm.mixing import mix_sources, mixing_plan
from aerosonic.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from aerosonic.llm.toxicity import score_toxicity

LONG = " ".join(f"word{i}" for i in range(60))
# Made up: copies, one-word edits, blanks, nulls, a repeated row and a null id.
TEXTS = [
    (1, LONG), (2, LONG.upper()), (3, LONG.replace("word30", "other")), (4, LONG[: len(LONG) // 2]),
    (5, None), (6, ""), (7, " \n\t"), (8, "ab"), (9, "a b"), (9, "a b"), (None, "A  B"), (10, "über ß 日本語 text here"),
]
DDL = "doc_id long, text string, source string, component_id string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None if i == 8 else f"s{(i or 0) % 2}", "clash") for i, t in TEXTS], DDL)


def test_near_duplicates(documents):
    groups = {(r.id, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)} <= groups
    assert {(5, 5, True), (6, 6, True), (7, 7, True), (8, 8, True), (9, 9, True), (None, 9, False)} <= groups
    assert sorted(r.doc_id for r in without_near_duplicates(documents).collect()) == [1, 4, 5, 6, 7, 8, 9, 10]


def test_exact_duplicates(documents):
    rows = {r.id: r for r in exact_duplicates(documents).collect()}
    assert rows[5].keep_id == rows[6].keep_id == 7 and rows[5].group_size == 3 and rows[7].kept
    assert rows[8].keep_id == 9 and rows[8].group_size == 3 and not rows[8].kept
    assert rows[1].text_sha256 == hashlib.sha256(LONG.replace(" ", "").encode()).hexdigest()


def test_benchmark_passages(spark, documents):
    benchmark = spark.createDataFrame([(2, "WORD3, word4 (word5)"), (11, " ".join(LONG.split()[20:40])), (None, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in find_benchmark_passages(documents, benchmark).collect()}
    assert rows[1]["items"] == ["11", "2"] and [tuple(s) for s in rows[1].spans] == [(3, 6), (20, 40)]
    assert [tuple(s) for s in rows[3].spans] == [(3, 6)] and rows[5].n_words == 0 and rows[10]["items"] == []
    assert all(r.spans == [] for r in find_benchmark_passages(documents, benchmark.limit(0)).collect())


def test_languages(spark):
    # Made up: two small languages and texts without letters.
    rows = [(i, "the wind and the rain " * 3, "en") for i in range(20)] + [(i, "der Wind und das Wetter " * 3, "de") for i in range(20, 40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "and the wind"), (2, "UND DAS WETTER " * 400), (3, None), (4, "12 - 3"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(texts, model).collect()}
    assert found == {1: "en", 2: "de", 3: UNDETERMINED, 4: UNDETERMINED, 5: UNDETERMINED}


def test_repeated_lines(spark):
    line = "The station recorded two aircraft between nine and ten in the morning of the first day of June, and one more later"
    edited = line.replace("two", "six")
    texts = [(1, f"{line}\nshort"), (2, f"intro\n{edited}\nshort"), (3, line + "\n" + line), (4, None), (5, "")]
    rows = {r.doc_id: r for r in without_duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [rows[i].text for i in (1, 2, 3, 4, 5)] == [f"{line}\nshort", "intro", "", None, ""]
    assert [rows[i].lines_removed for i in (1, 2, 3, 4, 5)] == [0, 2, 2, 0, 0]


def test_repeated_short_lines(spark):
    # Made up: short lines in two scripts, and blank lines between paragraphs.
    texts = [(1, "Read more\n\n今天天气很好。\n\nok"), (2, "read more\n\n明天会下雨。\n\n今天天气很好。\nok\nno")]
    rows = {r.doc_id: r.text for r in without_duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows == {1: texts[0][1], 2: "\n明天会下雨。\n\nno"}


def test_repeated_lines_without_blanks_between_words(spark):
    # Made up: ideographs with one changed, a line of blanks, and a line unlike the others.
    line = "".join(chr(0x4E00 + 37 * i) for i in range(80))
    texts = [(1, line), (2, line[:40] + "一" + line[41:]), (3, " " * 40), (4, "".join(chr(0x6E00 + 29 * i) for i in range(80)))]
    rows = {r.doc_id: r.lines_removed for r in without_duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows == {1: 0, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize(
    "lines",
    [
        ["https://www.harbour.example/tides/monday", "https://www.museum.example/opening-hours", "* https://www.garden.example/roses/red"],
        ["2024-06-01,1,north,cloudy,seventeen", "2024-06-01,1,south,sunshine,twenty-six", "2024-06-01,1,west,thunderstorm,nine"],
        ["สวัสดีครับวันนี้อากาศดีมากเราไปเดินเล่น", "สวัสดีเพื่อนบ้านกำลังทำอาหารเย็นอยู่ในครัว"],
    ],
)
def test_unlike_lines_that_begin_alike_stay(spark, lines):
    # Made up: addresses, table rows and Thai sentences that share only their first characters.
    texts = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.lines_removed for r in without_duplicate_lines(texts).collect()] == [0] * len(lines)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing_plan(docs, block_words=200, shard_words=1000)
    taken = F.sum(F.col("size") * F.size("places")).alias("taken")
    sources = plan.groupBy("source", "target", "source_size").agg(taken, F.max(F.size("places")).alias("most")).collect()
    assert len(sources) == 4 and all(abs(r.taken - r.target) <= 7 and r.most <= 2 for r in sources)
    assert abs(sum(r.target for r in sources) - 1.5 * sum(len(t.split()) for _, t, _ in rows)) < 1e-6
    assert mix_sources(docs, plan).count() == plan.agg(F.sum(F.size("places"))).first()[0]
    assert mix_sources(docs.limit(0), mixing_plan(docs.limit(0))).count() == 0


def test_toxicity_ranks_insults_higher(spark):
    # Made up: insults among plain words.
    rows = [(i, f"the quiet harbour {i} " * 5 + ("you idiot, you moron" if i % 4 == 0 else "good day"), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    scored = {r.id: r for r in score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300")).collect()}
    assert all(scored[i].predicted == t for i, _, t in rows[300:]) and scored[1000].predicted == scored[1001].predicted == 0


@pytest.mark.parametrize("operator", [near_duplicate_groups, exact_duplicates, without_duplicate_lines])
def test_empty_tables(documents, operator):
    assert operator(documents.limit(0)).count() == 0


