"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.llm.columns import nest_original_row
from loopmart.llm.decontamination import decontaminate
from loopmart.llm.jaccard_join import drop_near_duplicates
from loopmart.llm.line_dedup import remove_repeated_lines
from loopmart.llm.packing import pack_pieces
from loopmart.llm.quality import score_quality
from loopmart.llm.queries import read_table
from loopmart.llm.scratch import scratch_tables, checkpoint_and_release_shuffles
from loopmart.llm.tokenization import tokenize_pieces


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the weakly supervised quality rules."""
    return score_quality(nest_original_row(docs)).filter("kept").select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents that become blank."""
    is_edited = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_edited, n_chars).otherwise(F.col("row.n_chars"))
        )
    return (
        remove_repeated_lines(nest_original_row(docs))
        .filter(~is_edited | F.col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that overlap the benchmark, as the remaining text may leak answers."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return (
        decontaminate(nest_original_row(docs), benchmark)
        .filter("NOT contaminated")
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a 1024-token sequence."""
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "pipeline") as materialize:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_and_release_shuffles(docs)
