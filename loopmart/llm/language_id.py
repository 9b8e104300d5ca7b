"""Language identification that picks the language whose model compresses a text best."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.llm.batches import apply_text_udf, to_byte_buffer
from loopmart.llm.columns import expand_struct
from loopmart.llm.context_tree import MAX_ORDER, ContextTree, iter_ngram_blocks
from loopmart.llm.corpus import sample_texts
from loopmart.llm.scratch import checkpoint_and_release_shuffles

UNDETERMINED = "und"

_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one static context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length of each text in bits, with one row per language."""
        bits = np.zeros((len(self.trees), len(texts)))
        for block, offsets in iter_ngram_blocks(*to_byte_buffer(texts), self.order):
            inverse, ngrams = pd.factorize(block, size_hint=1 << 17)
            sort_indices = np.argsort(ngrams)
            ngram_bits = np.empty(len(ngrams))
            non_empty = np.flatnonzero(np.diff(offsets))
            for language_bits, tree in zip(bits, self.trees.values()):
                ngram_bits[sort_indices] = tree.code_lengths(ngrams[sort_indices])
                language_bits[non_empty] += np.add.reduceat(
                    ngram_bits.take(inverse), offsets[non_empty]
                )
        return bits

    def predict(self, texts: pa.Array) -> dict:
        """Return each text's most likely language, its probability and its bits per byte."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), None)
        if self.trees:
            rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            bits = self.code_lengths(texts)[:, rows]
            min_bits = bits.min(axis=0)
            languages[rows] = np.array(list(self.trees), object)[bits.argmin(axis=0)]
            scores[rows] = 1 / np.exp2(min_bits - bits).sum(axis=0)
            bits_per_byte[rows] = min_bits / pc.binary_length(texts).to_numpy()[rows]
        return {"lang_pred": languages, "score": scores, "bits_per_byte": bits_per_byte}


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``bits_per_byte``, using only the text.

    The score is the language's posterior probability under a uniform prior. High ``bits_per_byte``
    indicates that no language fits the text well. Ties are broken alphabetically. Text that is null
    or has no letters is labelled ``und`` with score 0, as is all text if the model has no
    languages. All input rows and their other columns are preserved.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return expand_struct(docs, apply_text_udf(model.predict, schema, _CHUNK_BYTES))


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 4,
    texts_per_language: int = 2000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Fit a model by counting byte n-grams per ``lang`` in a bounded sample of whole texts.

    Each language contributes up to ``texts_per_language`` distinct texts, stopping once it reaches
    its equal share of ``max_bytes``. This bounds the size of the model held by each task. Rows
    without a language or text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["stratum"].unique():
                texts = batch["text"].filter(pc.equal(batch["stratum"], language))
                for block, _ in iter_ngram_blocks(*to_byte_buffer(texts), order):
                    ngrams, counts = np.unique_counts(block)
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": ngrams, "count": counts}
                    )

    valid_docs = labelled_docs.where("lang IS NOT NULL AND text <> ''").selectExpr(
        "lang AS stratum", "text"
    )
    sample = checkpoint_and_release_shuffles(
        sample_texts(valid_docs, texts_per_language)
    )
    bytes_per_language = max_bytes / max(1, sample.where("draw = 1").count())
    text_bytes = F.octet_length("text")
    bytes_before = (
        F.sum(text_bytes).over(Window.partitionBy("stratum").orderBy("draw"))
        - text_bytes
    )
    counts = (
        sample.withColumn("bytes_before", bytes_before)
        .where(F.col("bytes_before") < bytes_per_language)
        .mapInArrow(count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in counts.groupby("lang")
    }
    return LanguageModel(order, trees)
