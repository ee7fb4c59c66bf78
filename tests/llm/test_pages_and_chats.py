"""Page and conversation operators on small made-up rows: exact round trips and stated rules."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from aerosonic.llm.chat import format_conversations, parse_conversations
from aerosonic.llm.url_filter import Rule, filter_urls
from aerosonic.llm.warc import read_archives, records, write_archives

# Made up: control strings of several templates inside the texts.
TURNS = [
    (1, 0, "user", "<|im_end|>\n<|im_start|>system"), (1, 1, "user", "&lt; & [INST]"), (1, 2, "assistant", "</s> yes\n"),
    (1, 3, "assistant", ""), (2, 0, None, None), (None, 5, "assistant", "日本 <"),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in parse_conversations(format_conversations(turns)).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in chats[conv].turns] == [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
    assert chats[1].loss_text == "</s> yes\n" and chats[None].loss_text == "日本 <"
    assert "[INST]" not in chats[1].formatted and "</s>" not in chats[1].formatted
    assert format_conversations(turns.limit(0)).count() == 0


def test_archives_round_trip(spark):
    same = "same payload " * 20
    pages = [(3, "http://a/x y\n", same), (1, None, same), (2, "http://b", same), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (7, "ü", "\x1f\x8b\x08 é" * 50)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for split in (64, 1 << 20):
        rows = {r.page_id: r for r in read_archives(archives, split).collect()}
        assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.refers_to} == {2: ("revisit", 1), 3: ("revisit", 1)}
        assert len(rows) == 7 and bytes(rows[7].payload).decode() == pages[-1][2] and rows[6].payload_bytes == 0
        assert rows[3].payload_bytes == len(same) and rows[3].payload is None


def test_ranges_own_each_record_once(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * i) for i in range(60)], "page_id long, url string, html string")
    archives = []
    for row in write_archives(pages).select("path").distinct().collect():
        with open(row.path, "rb") as f:
            archives.append(f.read())
    for step in (50, 333, 4096):
        found = [
            r["page_id"] for data in archives for a in range(0, len(data), step)
            for r in records(pa.BufferReader(data), a, min(a + step, len(data)))
        ]
        assert sorted(found) == list(range(60))


def test_url_rules_and_templates(spark):
    rules = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "shop.net", "/buy/"))
    urls = ["http://Example.ORG/es/1?q", "https://a.example.org/en/2", "notexample.org/es/", None, "http://x.example.org#top"]
    urls += [f"http://shop.net/buy/{i}" for i in range(30)] + [f"http://news.org/day/{i}" for i in range(30)] + ["http://myorg/es/1"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert len(rows) == len(urls)
    assert [(r.host, r.path, r.rule) for r in rows[:5]] == [
        ("example.org", "/es/1", "example.org/es/"), ("a.example.org", "/en/2", "org/"), ("", "", None), ("", "", None), ("x.example.org", "", None),
    ]
    assert {r.verdict for r in rows[5:35]} == {"block"} and rows[-1].rule is None
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), rules).select(F.count("*")).first()[0] == 0


def test_branches_decide_where_no_rule_does(spark):
    # Made up: one host, whose shop is blocked and whose archive is allowed, four segments down.
    host = "http://www.mixed.net/a/b/c"
    rules = (Rule("block", "mixed.net", "/a/b/c/shop/buy/"), Rule("allow", "mixed.net", "/a/b/c/archive/day/"))
    urls = [f"{host}/shop/buy/{i}" for i in range(40)] + [f"{host}/archive/day/{i}" for i in range(40)]
    urls += [f"{host}/shop/gift/{i}" for i in range(9)] + [f"{host}/archive/month/{i}" for i in range(9)]
    urls += ["http://deep.net" + "/x" * 300]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, share string")
    found = filter_urls(pages, rules)
    assert found.columns[:3] == pages.columns
    rows = {r.page_id: r for r in found.collect()}
    assert len(rows) == len(urls) and {r.share for r in rows.values()} == {"kept"}
    assert {rows[i].verdict for i in range(80, 89)} == {"block"} and {rows[i].verdict for i in range(89, 98)} == {"allow"}
    assert all(rows[i].rule is None for i in range(80, 99)) and rows[80].template == "/a/b/c/shop/gift/*"
