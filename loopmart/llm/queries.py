"""Predefined jobs that run each corpus operator on the full tables in a data directory.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet. The jobs
report counts and digests; the underlying operators return the texts, spans and files.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.llm.columns import total_span_length
from loopmart.llm.decontamination import decontaminate
from loopmart.llm.jaccard_join import find_near_duplicate_groups
from loopmart.llm.language_id import fit_language_model, identify_language
from loopmart.llm.line_dedup import remove_repeated_lines
from loopmart.llm.packing import pack_pieces
from loopmart.llm.quality import score_quality
from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.llm.secret_scan import (
    PATTERNS,
    fit_secret_tagger,
    scan_secrets,
    build_training_examples,
)
from loopmart.llm.suffix_dedup import remove_repeated_bytes
from loopmart.llm.tokenization import tokenize_pieces
from loopmart.llm.url_filter import classify_urls, url_path
from loopmart.llm.warc import read_archives, resolve_revisits, write_archives
from loopmart.operators.materialize import broadcast_if_small, get_shared_dir
from loopmart.sources.folders import escape_glob, temporary_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Pages have no capture timestamp. A fixed value keeps the archives reproducible.
CAPTURED_AT = datetime(2024, 4, 5, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to their labels, if any, on the document id at the end of the URL path. A page
    is bad if its document is labelled low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    path_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.[a-z]+)?\z", 1
    )
    labels = broadcast_if_small(
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(
            F.max(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias(
                "is_bad"
            )
        )
    )
    labelled_pages = pages.withColumn("doc_id", path_doc_id.try_cast("bigint")).join(
        labels, "doc_id"
    )
    return classify_urls(pages, labelled_pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences.

    Each piece's token ids are replaced by a checksum.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, with its text statistics and probability."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "copy_of")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs that are long or occur in many documents, keeping the first of each."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("kept_text").alias("text"),
        "n_lines",
        "n_removed_lines",
        _array_size("removed_runs").alias("n_runs"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap on word 10-grams, or on whole items if shorter."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: full-match counts per pattern, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    tagger = fit_secret_tagger(build_training_examples(docs))
    return scan_secrets(docs, tagger, whole_matches=True).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    A document with a null id is excluded from training, and its ``held_out`` is null.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    return identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record."""
    pages = read_table(spark, data_dir, "pages")
    with temporary_folder(spark, f"{get_shared_dir(spark)}/archives") as archive_dir:
        records = checkpoint_and_release_shuffles(
            read_archives(write_archives(pages, archive_dir, CAPTURED_AT)).drop(
                "payload"
            )
        )
    return resolve_revisits(records, ["payload_bytes"]).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")
