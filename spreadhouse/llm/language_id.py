"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass. The log probability matrix has a
fixed number of rows, so it is broadcast and prediction needs no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.llm.batches import (
    Batches,
    prepare_workers,
    run_starts,
    slices,
    sum_over_partitions,
)

UNDETERMINED_LANGUAGE = "und"

_SPACE_CODE_POINT = ord(" ")
# Separate texts with a Unicode noncharacter so that n-grams never cross a text boundary.
_TEXT_SEPARATOR = chr(0xFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``order`` characters into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """

    order: int = 4
    bits: int = 18

    def entries(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the sparse text-by-bucket matrix, one bounded window of characters at a time.

        Each item holds the text index of every character and, for each n-gram length, the bucket
        of the n-gram ending at that character.
        """
        lookback = self.order - 1
        padding = _TEXT_SEPARATOR * self.order
        padded_texts = [f"{padding} {text} " for text in texts]
        end_offsets = np.cumsum([len(text) for text in padded_texts])
        joined = "".join(padded_texts)
        history = np.zeros(self.order, np.uint32)
        for start in range(0, len(joined), _WINDOW_CHARACTERS):
            window = joined[start : start + _WINDOW_CHARACTERS].encode("utf-32-le")
            symbols = _build_normalization_table().take(np.frombuffer(window, "<u4"))
            chars_per_text = np.diff(
                np.clip(end_offsets - start, 0, len(symbols)), prepend=0
            )
            text_indices = np.repeat(
                np.arange(len(texts), dtype=np.int32), chars_per_text
            )

            keep_mask = (symbols != _SPACE_CODE_POINT) | (
                np.append(history[-1], symbols[:-1]) != _SPACE_CODE_POINT
            )
            symbols = symbols[keep_mask]
            text_indices = text_indices[keep_mask]
            stream = np.concatenate([history[1:], symbols])
            history = np.concatenate([history, symbols])[-self.order :]

            char_positions = np.flatnonzero(symbols)
            hashes = np.zeros(len(symbols), np.uint32)
            buckets = []
            for lag in range(self.order):
                hashes ^= hashes >> 15
                hashes += stream[lookback - lag : len(stream) - lag]
                hashes *= _HASH_MULTIPLIER
                buckets.append(hashes.take(char_positions) >> 32 - self.bits)
            if len(char_positions):
                yield text_indices.take(char_positions), buckets


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    table[ord(_TEXT_SEPARATOR)] = 0
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors by language and log probabilities by (bucket, language)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            joint = self.log_joint([texts[i] for i in valid_indices])
            predictions[valid_indices] = np.array(self.languages, object)[
                joint.argmax(axis=1)
            ]
            scores[valid_indices] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def log_joint(self, texts: list[str]) -> np.ndarray:
        """Return the joint log likelihood: log priors + sparse counts @ log probabilities."""
        joint = np.tile(self.log_priors, (len(texts), 1))
        for text_indices, buckets in self.hasher.entries(texts):
            terms = sum(
                self.log_probabilities.take(bucket_ids, axis=0)
                for bucket_ids in buckets
            )
            starts = run_starts(text_indices)
            joint[text_indices[starts]] += np.add.reduceat(
                terms, starts, dtype=np.float64
            )
        return joint


def train_language_model(
    docs: DataFrame,
    *,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 200,
) -> LanguageModel:
    """Train a language classifier on the full ``text`` of every row with a non-null ``lang``.

    A null text contributes only to its language's prior, and duplicate rows count each time.
    Without labelled rows the model has no languages. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, which bounds the model size (four bytes per bucket per language).
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = list(doc_counts)

    counts = _count_ngrams(labelled_df, languages, hasher)
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    # Buckets unseen in training stay at zero so that they do not favour any language.
    log_probabilities = np.zeros(counts.shape[::-1], np.float32)
    log_probabilities[seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ).T
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_probabilities, hasher
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    null ids and duplicate rows pass through. Existing columns with the output names are
    overwritten, and empty input returns an empty DataFrame.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, preserving the schema.

    Texts without letters are always dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = _predict_language(docs.sparkSession, model)["score"]
    return docs.filter(score >= max(min_score, sys.float_info.min))


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating in each task before the shuffle."""
    cell_count = len(languages) << hasher.bits

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(cell_count, np.int64)
        for batch in slices(batches):
            labels = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for text_indices, buckets in hasher.entries(
                batch["text"].fill_null("").to_pylist()
            ):
                language_offsets = (labels << hasher.bits).take(text_indices)
                for bucket_ids in buckets:
                    np.add.at(counts, language_offsets + bucket_ids, 1)
        return counts

    counts = sum_over_partitions(labelled_df, count_partition, cell_count)
    return counts.reshape(len(languages), 1 << hasher.bits)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [model_bc.value.predict(b["text"].to_pylist()) for b in batches]
        )

    return predict("text")
