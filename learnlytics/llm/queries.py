"""The corpus operators applied to a folder of tables, with production
parameters. Each function takes ``(spark, data_dir)`` and returns one row per
input row or group, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm import (chat_format, decontaminate, language_id, near_dups, packing, phrases, quality_classifier, quality_rules, repeats,
                             search, secret_scan, url_filter, warc)
from learnlytics.session import scratch_path, stage_table

#: Hosts and paths that the crawl may and may not use.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the quality rules for every document."""
    rows = quality_rules.ledger(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "measured", "failed")
    m = F.col("measured")
    return rows.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("clean-1").alias("kept"), "failed")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe, per conversation, what is read back from the examples."""
    ex = chat_format.examples(conversations)
    said = F.when(F.col("loss_length") > 0, chat_format.read_loss(F.col("formatted"), F.col("loss_start"), F.col("loss_length")))
    turns = F.when(F.col("last"), chat_format.read_turns(F.col("formatted")))
    rows = ex.select("conv_id", "example", said.alias("said"), turns.alias("turns"), F.length("formatted").cast("long").alias("chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = rows.select("conv_id", "example", F.coalesce("said", F.lit("")).alias("said"), F.size("turns").cast("long").alias("n"),
                       F.sha2(lines, 256).alias("digest"), "chars")
    out = rows.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "said"))), lambda x: x["said"]), "").alias("said"),
        F.sum("chars").alias("formatted_chars"))
    return out.select("conv_id", "n_turns", "turns_sha256", F.length("said").cast("long").alias("loss_chars"),
                      F.sha2("said", 256).alias("loss_sha256"), "formatted_chars")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in 13-word windows of benchmark items."""
    found = decontaminate.find_passages(table(spark, data_dir, "documents").select("doc_id", "text"),
                                        table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens and describe each piece."""
    pieces = packing.pack(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain and inside encoded layers."""
    found = secret_scan.scan_documents(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("plain_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("plain_secrets"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its least doc_id."""
    rows = near_dups.classify(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "class_key")
    rows = stage_table(rows, "classes")
    names = rows.filter("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    return rows.join(names, "class_key", "left").select(
        "doc_id", F.coalesce("least", "doc_id").alias("class_id"), F.coalesce("n", F.lit(1)).alias("class_size"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    tree = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), tree).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, then describe the records read back."""
    folder = scratch_path(spark, "archive")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the bytes of every 200-byte string that the documents hold more than once."""
    docs = table(spark, data_dir, "documents")
    cleaned = repeats.remove_repeats(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cleaned = stage_table(cleaned.select("text_key", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                         F.sha2("kept", 256).alias("kept_sha256")), "cleaned")
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")).join(cleaned, "text_key").drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is good, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    # the sample's ids go to the texts, not all texts to the labels
    known = quality_classifier.pick(table(spark, data_dir, "labels").filter(~held_out), "quality", "doc_id")
    classifier = quality_classifier.train(docs.join(F.broadcast(known), "doc_id"), label="quality")
    scored = quality_classifier.score(docs, classifier, 1)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two to five words that attract each other most."""
    return phrases.collocations(table(spark, data_dir, "documents")).withColumnRenamed("group", "lang")
