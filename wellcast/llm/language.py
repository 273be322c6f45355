"""Language identification with hyperdimensional profiles, after Joshi, Halseth and Kanerva (2016).

Each letter maps to a fixed random sign vector. A trigram *binds* its letters: their vectors are
rotated by position and multiplied. A text's profile *bundles* (sums) the vectors of its distinct
trigrams, and a language's prototype bundles the profiles of its texts. The predicted language is
the one whose prototype has the highest cosine similarity.

Signs are stored as bits, so multiplication is an XOR. Letter vectors are derived from code points,
so any script is supported and the model stores only one vector per language.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from wellcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    release_unused_memory,
    iter_text_slices,
)
from wellcast.sources import files

UNDETERMINED = "und"

# Caps the number of prototypes collected to the driver and sent to every task.
MAX_LANGUAGES = 2048

_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label_col: str = "lang", dimensions: int = 2048
    ) -> LanguageModel:
        """Fit one prototype per language from rows with a non-null label and at least one letter.

        Duplicate rows are counted each time. Profiles are integer vectors, so the prototypes do not
        depend on row order or partitioning.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and 192 at least."
            )

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                    trigrams = _Trigrams(batch["text"][row_slice], dimensions)
                    codes_by_language = defaultdict(list)
                    for language, text_codes in zip(
                        batch["language"][row_slice].to_pylist(), trigrams
                    ):
                        codes_by_language[language].append(text_codes)
                    for language, code_arrays in codes_by_language.items():
                        codes, counts = np.unique(
                            np.concatenate(code_arrays), return_counts=True
                        )
                        if len(codes):
                            sums[language] += trigrams.weighted_bundle(codes, counts)
            for language, vector in sums.items():
                yield pa.record_batch({"language": [language], "vector": [vector]})

        totals = (
            docs.select(col(label_col).cast("string").alias("language"), "text")
            .dropna()
            .mapInArrow(sum_profiles, "language string, vector array<long>")
            .select("language", posexplode("vector").alias("dimension", "value"))
            .groupBy("language", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("language")
            .agg(
                sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                    "sum"
                )
            )
            .orderBy("language")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"The column {label_col} has more than {MAX_LANGUAGES} languages."
            )
        sums = (
            totals["sum"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        )
        return cls(tuple(totals["language"].to_pylist()), sums.astype(np.float64))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file for reuse on unlabelled corpora."""
        payload = {"languages": self.languages, "dimensions": self.prototypes.shape[1]}
        files.write_json(
            spark, path, {**payload, "prototypes": self.prototypes.tolist()}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LanguageModel:
        payload = files.read_json(spark, path)
        prototypes = np.reshape(payload["prototypes"], (-1, payload["dimensions"]))
        return cls(tuple(payload["languages"]), prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype floored at 0.

        Uses the full text and no other column. Returns ``und`` and 0 if the text is null or has no
        letters, or if the model is empty. Ties resolve to the first language in code point order.
        Requires no shuffle. Empty input returns no rows.
        """
        prediction = self._judge()("text")
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float,
        languages: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default: any) with score >= ``min_score``."""
        allowed_languages = list(self.languages if languages is None else languages)
        predictions = docs.select(
            struct("*").alias("row"), self._judge()("text").alias("verdict")
        )
        is_accepted = col("verdict.language").isin(allowed_languages) & (
            col("verdict.score") >= min_score
        )
        return predictions.filter(is_accepted).select("row.*")

    def identify(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        unit_prototypes = self.prototypes / np.linalg.norm(
            self.prototypes, axis=1, keepdims=True
        )
        for row_slice in iter_text_slices(texts, _SLICE_BYTES):
            trigrams = _Trigrams(texts[row_slice], self.prototypes.shape[1])
            for codes in trigrams:
                if len(codes) and self.languages:
                    profile = trigrams.bundle(codes).astype(np.float64)
                    similarities = (
                        unit_prototypes @ profile / np.linalg.norm(profile)
                    ).round(12)
                    yield self.languages[similarities.argmax()], max(
                        float(similarities.max()), 0.0
                    )
                else:
                    yield UNDETERMINED, 0.0

    def _judge(self):
        @arrow_udf("struct<language: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"language": pa.string(), "score": pa.float64()})
            return release_unused_memory(
                pa.array(list(self.identify(texts)), result_type)
            )

        return predict_language


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a random bit vector per letter, packed into 64-bit words. A set bit encodes -1."""
    word_indices = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    return mix(
        (code_points.astype(np.uint64)[:, None] << 32 | word_indices) * GOLDEN_RATIO_64
    )


class _Trigrams:
    """Character trigrams of lowercased texts, with word separators collapsed to a single space."""

    def __init__(self, texts: pa.Array, dimensions: int):
        padded = [f" {text} ".lower() for text in texts.fill_null("").to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        distinct_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [unicodedata.category(chr(point))[0] for point in distinct_points]
        )
        # Combining marks are part of a word but do not form one on their own.
        alphabet = np.r_[
            ord(" "),
            distinct_points[categories == "M"],
            distinct_points[categories == "L"],
        ]
        alphabet_index = np.zeros(
            distinct_points[-1] + 1, np.int32 if len(alphabet) < 1024 else np.int64
        )
        alphabet_index[alphabet] = np.arange(len(alphabet))

        self._letters = alphabet_index[code_points]
        self._base = len(alphabet)
        self._first_letter = 1 + np.count_nonzero(categories == "M")
        self._offsets = lengths_to_offsets([len(text) for text in padded])
        vectors = letter_vectors(alphabet, dimensions)
        self._rotated = [np.roll(vectors, position, axis=1) for position in range(3)]

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield the distinct trigrams of each text, encoded as integers."""
        for start, stop in pairwise(self._offsets):
            letters = self._letters[start:stop]
            if letters.max() < self._first_letter:
                yield letters[:0]
                continue
            letters = letters[np.append(letters[1:] | letters[:-1], 1) != 0]
            codes = np.sort(
                (letters[:-2] * self._base + letters[1:-1]) * self._base + letters[2:]
            )
            yield codes[np.append(codes[1:] != codes[:-1], True)]

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        n_negative = np.zeros(64 * self._rotated[0].shape[1], np.int64)
        # A sum over 255 rows fits in a byte, so each 64-bit addition covers eight dimensions.
        for start in range(0, len(codes), 255):
            bits = self._bind(codes[start : start + 255])
            n_negative += bits.view(np.uint64).sum(axis=0).view(np.uint8)
        return len(codes) - 2 * n_negative

    def weighted_bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        bit_positions = range(int(counts.max()).bit_length())
        return sum(
            self.bundle(codes[counts >> bit & 1 == 1]) << bit for bit in bit_positions
        )

    def _bind(self, codes: np.ndarray) -> np.ndarray:
        bigrams, third = np.divmod(codes, self._base)
        first, second = np.divmod(bigrams, self._base)
        vectors = (
            self._rotated[0][first] ^ self._rotated[1][second] ^ self._rotated[2][third]
        )
        return np.unpackbits(vectors.view(np.uint8), axis=1)
