"""Corpus jobs by name: each reads whole tables below a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.llm import benchmark_leaks, byte_pairs, collocations, credentials, exact_copies, merkle_manifest, personal_data, quality, shingle_join, source_mixing, spans, url_templates, web_archive
from solarmeld.llm.store import table


def exact_text_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which of them stays (the latest)."""
    found = exact_copies.text_copies(table(spark, root, "documents"), keep="largest")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", exact_copies.is_kept().alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document, and each source's target."""
    mixed = source_mixing.mix_documents(table(spark, root, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    kinds = personal_data.KINDS
    every = spans.by_kind(F.concat("certain", "learnt"), kinds + personal_data.LOOSE_KINDS)
    return found.select(
        F.col("id").alias("doc_id"), *[spans.of_kind(F.col("certain"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.listed(F.col("certain")), 256).alias("base_sha256"), spans.listed(every).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind."""
    found = credentials.find_secrets(table(spark, root, "documents"))
    kinds = credentials.KINDS
    every = spans.by_start(F.concat("certain", "linked"), kinds + credentials.PART_KINDS)
    return found.select(
        F.col("id").alias("doc_id"), *[spans.of_kind(F.col("certain"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.listed(F.col("certain")), 256).alias("base_sha256"), spans.listed(every).alias("spans"))


URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to crawl: by rule where one fits, else by the host's path templates."""
    judged = url_templates.judge_urls(table(spark, root, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template", "share")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back through the capture index."""
    pages = table(spark, root, "pages")
    archive = web_archive.write_archive(pages, web_archive.archive_folder(spark))
    wanted = pages.select(web_archive.capture_key(F.col("url"), F.col("page_id")).alias("capture"))
    records = web_archive.read_records(archive, web_archive.look_up(archive, wanted), with_payload=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


# Documents that score below this are of low quality.
GOOD_ENOUGH = 0.3


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is; a fifth of the labels is held out to judge the scores."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = table(spark, root, "labels").filter(~held_out).select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality.score_texts(table(spark, root, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sets of three-word runs that are 90 % alike."""
    found = shingle_join.similar_documents(table(spark, root, "documents"), n=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of the tokens and of the text they give back.

    ``tokenizer`` is a tokenizer file; by default the byte-level one in the
    folder that ``TOKENIZER_DIR`` names.
    """
    merges = byte_pairs.read_merges(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = byte_pairs.encode_texts(table(spark, root, "documents"), merges)
    return byte_pairs.decode_tokens(encoded, merges).select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that belong together most, for each language."""
    return collocations.collocations(table(spark, root, "documents"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a hash tree by language, and whether its text is still the listed one.

    To show that changes are found, a third of the texts is lower-cased (A-Z)
    before it is checked against the tree.
    """
    docs, text = table(spark, root, "documents"), F.col("text")
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(text)
    listed, seen = (merkle_manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), t) for t in (text, changed))
    found = merkle_manifest.manifest(docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), listed.alias("leaf"), seen.alias("seen")))
    folded = found.withColumn("folded_root", merkle_manifest.folded(F.col("seen"), F.col("steps")))
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
