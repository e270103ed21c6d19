"""Queries that run each corpus operator on the full tables in a folder, with standard settings.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
Texts and token ids are reported as digests; the underlying operators return them in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.llm.decontamination import find_contamination
from oncoloom.llm.distribution import read_table, stage_table
from oncoloom.llm.language import fit_language_model, identify_languages
from oncoloom.llm.near_duplicates import cluster_near_duplicates
from oncoloom.llm.packing import SequencePacker, pack_documents
from oncoloom.llm.quality import apply_quality_rules, fit_quality_rules
from oncoloom.llm.substring_dedup import remove_repeated_words
from oncoloom.llm.suffix_dedup import remove_repeated_bytes
from oncoloom.llm.token_counts import count_tokens
from oncoloom.llm.tokenizer import BytePairTokenizer
from oncoloom.llm.toxicity import fit_severity_model, grade_toxicity
from oncoloom.llm.warc_reader import read_warc, resolve_revisits
from oncoloom.llm.warc_writer import PAGE_ID_FIELD, write_warc
from oncoloom.workspace import new_scratch_path

CONTEXT_TOKENS = 1024


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and summarize each page's record."""
    archive_folder = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_folder)
    archives = read_warc(spark, archive_folder)
    if errors := archives.damage.take(1):
        raise OSError(f"An archive in {archive_folder} is damaged: {errors[0]}")
    payload_stats_df = archives.records.select(
        "fields",
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved_df = resolve_revisits(
        stage_table(payload_stats_df), payload_stats_df.columns[1:]
    )
    return resolved_df.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "original.page_id AS refers_to",
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the labels and predict each document's toxicity and severity (0 to 3)."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity_model(docs, read_table(spark, folder, "labels"))
    prediction_cols = ["toxic", "toxic_probability", "grade", "expected_severity"]
    return grade_toxicity(docs, model).select("doc_id", *prediction_cols)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and summarize the remaining text."""
    deduped_df = remove_repeated_words(
        read_table(spark, folder, "documents"), window=13
    )
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 10% of an item to differ."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "array_min(matches.distance) AS min_distance",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarize the remaining text."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links at 5-gram Jaccard threshold 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def balanced_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    docs = read_table(spark, folder, "documents")
    segments_df = pack_documents(
        docs, BytePairTokenizer.load(), SequencePacker(CONTEXT_TOKENS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, folder, "documents")
    flagged_df = apply_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    bucket = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", bucket.eqNullSafe(2)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), BytePairTokenizer.load()
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
