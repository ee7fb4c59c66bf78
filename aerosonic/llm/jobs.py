"""Corpus jobs over a data folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosonic.llm.chat import format_conversations, parse_conversations
from aerosonic.llm.compression import judge_quality
from aerosonic.llm.decontamination import find_benchmark_passages
from aerosonic.llm.exact_duplicates import exact_duplicates
from aerosonic.llm.language_id import fit_language_model, identify_languages
from aerosonic.llm.line_duplicates import without_duplicate_lines
from aerosonic.llm.mixing import mixing_plan
from aerosonic.llm.near_duplicates import near_duplicate_groups
from aerosonic.llm.prefix_trie import conversation_trie, ended_conversations
from aerosonic.llm.toxicity import score_toxicity
from aerosonic.llm.url_filter import Rule, filter_urls
from aerosonic.llm.warc import read_archives, write_archives

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at 80 per cent."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages; contaminated from one word in twenty."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to blanks, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def _id_remainder(divisor: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(_id_remainder(5) != 0))
    found = identify_languages(documents.select("doc_id", "text"), model)
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside fold 1 of 3."""
    labels = _table(spark, folder, "labels").where(_id_remainder(3) != 1)
    scored = score_toxicity(_table(spark, folder, "documents"), labels).withColumnRenamed("id", "doc_id")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    plan = mixing_plan(_table(spark, folder, "documents"))
    each = plan.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    taken = F.col("size") * F.size("places")
    return each.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that repeat elsewhere cut out of its text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return without_duplicate_lines(documents).select("doc_id", "lines_removed", "text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and describe what reading the result back gives."""
    chats = parse_conversations(format_conversations(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    read = read_archives(write_archives(_table(spark, folder, "pages")))
    size = F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long")
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return read.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix that conversations begin with, and what caching it would save."""
    trie, ends = conversation_trie(turns, conversations)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return trie.join(ended_conversations(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )


def documents_of_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like prose: enough words, little repetition, and compressible as prose is."""
    return judge_quality(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
