"""Chat conversations as training text with a loss mask, and back; column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
#: Characters that begin control strings, here and in other common templates, and what stands for them in texts.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def _escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by turn, then
    role and text where turns tie, and repeated rows are turns of their own.
    Null roles and texts count as empty; rows without a conversation form one.
    Adjacent turns of one role share a block, with a mark between their texts.
    No text can spell a control string, as the characters that begin one are
    escaped.  ``loss_spans`` are the ranges [start, end) of ``formatted``, in
    characters, that hold the texts of ``trained_role``.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        joined = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        ends = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        name = F.replace(_escaped(t["role"]), F.lit("\n"), F.lit("&#10;"))
        return F.struct(
            F.when(joined, F.lit(NEXT)).otherwise(F.concat(F.lit(START), name, F.lit("\n"))).alias("lead"),
            _escaped(t["text"]).alias("text"),
            F.when(ends, F.lit(END + "\n")).otherwise("").alias("tail"),
            (t["role"] == trained_role).alias("trained"),
        )

    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(a: Column, p: Column) -> Column:
        begin = a["at"] + F.length(p["lead"])
        end = begin + F.length(p["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(p["trained"], F.concat(a["spans"], span)).otherwise(a["spans"])
        return F.struct((end + F.length(p["tail"])).alias("at"), spans.alias("spans"))

    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"], p["tail"])), "")
    spans = F.aggregate("pieces", start, advance)["spans"]
    return pieces.select("conv_id", whole.alias("formatted"), spans.alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read ``format_conversations`` output back: ``conv_id``, ``turns`` (role, text) and ``loss_text``."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.greatest(F.size(F.split("formatted", r"<\|im_start\|>")) - 1, F.lit(0)))

    def turns(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(name) + 2, F.length(block) - F.length(name) - 2 - len(END))
        role = _unescaped(F.replace(name, F.lit("&#10;"), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda t: F.struct(role.alias("role"), _unescaped(t).alias("text")))

    masked = F.transform("loss_spans", lambda s: _unescaped(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"), F.array_join(masked, "").alias("loss_text"), "formatted")
