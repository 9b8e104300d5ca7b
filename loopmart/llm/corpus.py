"""Unique document keys and bounded stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.llm.columns import unique_column_name
from loopmart.operators.materialize import broadcast_if_small

DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1


class Corpus:
    """Documents with a composite key that is unique even when ``doc_id`` is null or duplicated.

    ``doc`` is the id, with null mapped to the maximum bigint. ``variant`` distinguishes texts that
    share an id. It is 0 for all other rows, so it adds almost no shuffle cost. Rows with the same
    id and text are treated as one document.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
        self._text = F.coalesce("text", F.lit(""))
        id_counts = docs.groupBy(self._doc.alias("doc")).count()
        self._shared_ids = broadcast_if_small(
            id_counts.filter("count > 1").select("doc")
        )

    def texts(self) -> DataFrame:
        """Return ``doc``, ``variant`` and ``text`` for each document. Null text becomes empty."""
        texts = self._docs.select(self._doc.alias("doc"), self._text.alias("text"))
        unique_id_texts = texts.join(self._shared_ids, "doc", "left_anti")
        shared_id_texts = texts.join(self._shared_ids, "doc", "left_semi")
        return unique_id_texts.withColumn(
            "variant", F.lit(0).cast("bigint")
        ).unionByName(
            shared_id_texts.withColumn("variant", F.xxhash64("text")).dropDuplicates(
                DOCUMENT_KEY
            )
        )

    def attach(self, results: DataFrame, column: str) -> DataFrame:
        """Left-join the array ``column`` from ``results`` onto the input rows by document key.

        Documents with no row in ``results`` get an empty array.
        """
        docs = self._docs.drop(column)
        shared_col, doc_col, variant_col = (
            unique_column_name(docs, name) for name in ("_shared", "_doc", "_variant")
        )
        flagged_docs = docs.join(
            self._shared_ids.toDF(shared_col), self._doc == F.col(shared_col), "left"
        )
        text_hash = F.when(F.col(shared_col).isNull(), 0).otherwise(
            F.xxhash64(self._text)
        )
        keyed_results = results.select(*DOCUMENT_KEY, column).toDF(
            doc_col, variant_col, column
        )
        return (
            flagged_docs.withColumns({doc_col: self._doc, variant_col: text_hash})
            .join(keyed_results, [doc_col, variant_col], "left")
            .withColumn(column, F.coalesce(column, F.array()))
            .drop(shared_col, doc_col, variant_col)
        )


def sample_texts(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``text`` values per ``stratum``, numbered by ``draw``.

    Sampling is based on a hash of the text, so it is independent of row order and partitioning, and
    duplicates do not increase a text's probability. Only about twice the sample size is shuffled.
    """
    hashed_texts = df.select(
        "stratum", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    )
    distinct_counts = hashed_texts.groupBy("stratum").agg(
        F.approx_count_distinct("lot").alias("supply")
    )
    return (
        hashed_texts.join(broadcast_if_small(distinct_counts), "stratum")
        .filter(F.col("lot") * F.col("supply") <= 2 * sample_size + 32)
        .dropDuplicates(["stratum", "lot"])
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("stratum").orderBy("lot"))
        )
        .filter(F.col("draw") <= sample_size)
        .select("stratum", "text", "draw")
    )
