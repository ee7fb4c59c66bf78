"""Spelling groups, conversation tries, compression rules and repeated lines against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from aerosonic.llm import prefix_trie
from aerosonic.llm.compression import judge_quality
from aerosonic.llm.line_duplicates import duplicate_lines
from aerosonic.llm.spelling import TRIE_LETTERS, spelling_groups, words_of


def _edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}
    return near - {word}


def test_spelling_groups_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(250)}
    long = ["x" * TRIE_LETTERS, "x" * (TRIE_LETTERS + 1), "x" * TRIE_LETTERS + "y", "y" + "x" * 300, "x" * 300]
    counts = {w: draw.randint(1, 40) for w in [*sorted(words), *long]}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    found = {r.word: r for r in spelling_groups(spark.createDataFrame(rows, "word string")).collect()}
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert set(found) == set(known)
    forms = {}
    for word, n in known.items():
        near = _edits(word, "abéxy") & set(known)
        best = min(near, key=lambda v: (-known[v], v), default=None)
        forms[word] = best if best and known[best] >= 2 * n else None
        assert (found[word].n_near, found[word].form) == (len(near), forms[word]), word
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_letter_runs_and_odd_tables_give_none(spark):
    texts = spark.createDataFrame([(1, "Été's ÉTÉ x2y"), (2, None), (3, ""), (4, "…")], "doc_id long, text string")
    assert [(r.id, r.word) for r in words_of(texts).collect()] == [(1, "Été".replace("É", "É")), (1, "s"), (1, "ÉtÉ"), (1, "x"), (1, "y")]
    assert spelling_groups(words_of(texts.limit(0))).count() == 0


@pytest.mark.parametrize(("shard", "queued"), [(10_000, 200_000), (3, 2)])
def test_prefix_trie_equals_brute_force(spark, monkeypatch, shard, queued):
    # Small shards and queues make the totals cross shards and spill.
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "QUEUED", queued)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 2)
    draw = random.Random(5)
    chats = {c: [(draw.choice(["user", None]), draw.choice(["a", "bb", ""])) for _ in range(draw.randint(1, 6))] for c in range(60)}
    rows = [(c, t or None, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.conversation_trie(turns, spark.createDataFrame([(99,)], "conv_id long"))
    members = defaultdict(list)
    for c, turns_of in {**chats, 99: []}.items():
        plain = tuple((r or "", t) for r, t in turns_of)
        for depth in range(len(plain) + 1):
            members[plain[:depth]].append(c)
    want = Counter()
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        children = sum(1 for m in members if m and m[:-1] == node)
        want[(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, len(leaves), saved)] += 1
    assert Counter(tuple(r) for r in nodes.collect()) == want
    assert {r.member: r.depth for r in ends.collect()} == {**{c: len(t) for c, t in chats.items()}, 99: 0}
    assert prefix_trie.conversation_trie(turns.limit(0))[0].count() == 0


def test_compression_rules_keep_prose_and_reject_repetition_and_noise(spark):
    draw = random.Random(7)
    stems = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(3000)]
    prose = " ".join(draw.choices(stems, weights=[1 / (i + 9) for i in range(3000)], k=700))
    noise = " ".join("".join(draw.choices([chr(c) for c in range(0x4E00, 0x9000)], k=9)) for _ in range(300))
    series = " ".join(f"item{i:05d}aaaaaaaaaaaaaaaaaaaa" for i in range(500))
    texts = [(1, prose), (2, noise), (3, series), (4, None), (5, ""), (6, "one two\none two\n \n \nthree $5"), (7, prose)]
    rows = {r.id: r for r in judge_quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [i for i in range(1, 8) if rows[i].kept] == [1, 7]
    assert not rows[2].base_failed and not rows[3].base_failed and rows[4].base_failed
    assert tuple(rows[6])[1:6] == (6, 19, 1, 1, 0) and rows[4].n_words == rows[5].n_words == 0


def test_similar_lines_equal_brute_force(spark):
    draw = random.Random(11)
    stock = ["".join(draw.choices("abcdef ", k=draw.choice([5, 40, 90]))) + "." for _ in range(25)]

    def varied(line: str) -> str:
        at = draw.randrange(len(line))
        return draw.choice([line, line.upper(), line[:at] + "é" + line[at + 1 :], line[:30]])

    texts = [(i, "\n".join([*(varied(draw.choice(stock)) for _ in range(4)), "", f"only here {i} " * 3])) for i in range(60)] + [(None, "x\nx"), (70, None)]
    found = {tuple(r) for r in duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).drop("text_hash").collect()}
    lines = [(i, n, line.lower().encode()) for i, t in texts for n, line in enumerate((t or "").split("\n")) if line.strip()]
    sets = {line: {line[k : k + 8] for k in range(max(len(line) - 7, 1))} for _, _, line in lines}
    group = {line: line for line in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
    first: dict = {}
    for i, n, line in sorted(lines, key=lambda x: (x[0] is not None, x[0] or 0, x[1])):
        first.setdefault(group[line], (i, n))
    assert found == {(i, n) for i, n, line in lines if first[group[line]] != (i, n)}
