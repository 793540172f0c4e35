"""Language identification using hyperdimensional character n-gram profiles.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded as the elementwise
product of its letter vectors, each rotated by its distance from the end. A text's profile is the
sum of its n-gram vectors, and a language's prototype is the sum of its text profiles (Joshi,
Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016). Summation is
order-independent, so training is a single fixed-size aggregation.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    percentile,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    try_element_at,
    when,
)

from listenlab.llm.arrays import mix64, slices_by_size
from listenlab.llm.corpus import text_bytes, text_or_empty
from listenlab.validation import require_at_least, require_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MIN_CLASSIFIABLE_LENGTH = 10
# Minimum score, as a fraction of the lower-quartile score of labelled texts of similar length.
MIN_QUARTILE_RATIO = 0.5

_SPACE = ord(" ")
_NUM_CODE_POINTS = sys.maxunicode + 1
_BYTES_PER_BATCH = 1 << 19
_TEXTS_PER_BATCH = 256
_NGRAMS_PER_STEP = 1_024
_NUM_LENGTH_BUCKETS = 32


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as n-gram profiles. More ``dimensions`` help separate similar languages."""

    dimensions: int = 2_048
    ngram: int = 3
    seed: int = 42

    def __post_init__(self):
        require_at_least("ngram", self.ngram, 1)
        if self.dimensions <= 0 or self.dimensions % 64:
            raise ValueError(
                f"dimensions must be a multiple of 64, not {self.dimensions}"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bit-packed vector of each code point, where a set bit represents -1."""
        seeds = mix64(code_points.astype(np.int64) + self.seed * _NUM_CODE_POINTS)
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        return mix64(seeds[:, None] + lanes).view(np.uint8)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector. Each rotation shifts by eight dimensions."""
        packed_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for code_points in ngrams.T:
            packed_vectors = np.roll(packed_vectors, 1, axis=1) ^ self.letter_vectors(
                code_points
            )
        return (1 - 2 * np.unpackbits(packed_vectors, axis=1).view(np.int8)).astype(
            np.float32
        )

    def profiles(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the sum of the n-gram vectors of each text in a small batch.

        Case is ignored, and each run of non-letters is collapsed to one space. A text without
        letters produces a zero vector.
        """
        ngrams, ngram_ids, text_ids = self._ngrams(texts)
        profiles = np.zeros((len(texts), self.dimensions))
        flat_indices, counts = np.unique(
            ngram_ids * len(texts) + text_ids, return_counts=True
        )
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            vectors = self.bind(ngrams[start : start + _NGRAMS_PER_STEP])
            weights = np.zeros(len(vectors) * len(texts), np.float32)
            offset = start * len(texts)
            chunk = slice(
                *np.searchsorted(flat_indices, [offset, offset + len(weights)])
            )
            weights[flat_indices[chunk] - offset] = counts[chunk]
            profiles += weights.reshape(len(vectors), len(texts)).T @ vectors
        return profiles

    def _ngrams(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, and the n-gram index and text index of each occurrence."""
        normalized_texts = [self._letters(text) for text in texts]
        code_points = np.concatenate(
            [*normalized_texts, np.zeros(self.ngram, np.uint32)]
        )
        lengths = [len(text) for text in normalized_texts]
        text_ids = np.repeat([*range(len(texts)), -1], [*lengths, self.ngram - 1])
        total_length = sum(lengths)
        starts = np.flatnonzero(text_ids[:total_length] == text_ids[self.ngram - 1 :])
        keys = np.zeros(total_length, np.int64)
        for i in range(self.ngram):
            keys *= _NUM_CODE_POINTS + 1
            keys += code_points[i : i + total_length]
        encoded = pa.array(keys[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        start_by_ngram = np.empty(len(encoded.dictionary), np.int64)
        start_by_ngram[ngram_ids] = starts
        return (
            code_points[start_by_ngram[:, None] + np.arange(self.ngram)],
            ngram_ids,
            text_ids[starts],
        )

    def _letters(self, text: bytes) -> np.ndarray:
        """Return a text's lowercase code points, with each run of non-letters replaced by a space.

        The result is padded to at least one n-gram, or is empty if the text has no letters.
        """
        padded_text = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        if not is_letter.any():
            return code_points[:0]
        keep_mask = is_letter | np.append(True, is_letter[:-1])
        normalized = np.where(is_letter, code_points, _SPACE)[keep_mask]
        return np.append(
            normalized, np.full(max(0, self.ngram - len(normalized)), _SPACE, np.uint32)
        )


def _iter_batches(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    """Yield the texts in order, in small batches to limit the memory used by n-gram counts."""
    for chunk in slices_by_size(texts, _BYTES_PER_BATCH):
        for start in range(chunk.start, chunk.stop, _TEXTS_PER_BATCH):
            yield texts[start : min(start + _TEXTS_PER_BATCH, chunk.stop)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True))


def _length_bucket() -> Column:
    """Return the log2 bucket of the text length, counting a run of non-letters as one character."""
    collapsed_text = regexp_replace(text_or_empty(), r"\P{L}{2,}", " ")
    return floor(log2(length(collapsed_text) + 1)).cast("int")


def _compute_thresholds(quartiles: dict[int, float]) -> list[float]:
    """Return the minimum score for each length bucket.

    A bucket without labelled texts falls back to the nearest bucket that has some. When
    extrapolating to shorter buckets, the threshold is scaled with the square root of the length,
    since cosine similarity falls no faster than that.
    """

    def compute_threshold(bucket: int) -> float:
        nearest_bucket = min(
            sorted(quartiles), key=lambda candidate: abs(candidate - bucket)
        )
        return (
            MIN_QUARTILE_RATIO
            * quartiles[nearest_bucket]
            * 2 ** (min(0, bucket - nearest_bucket) / 2)
        )

    return [compute_threshold(bucket) for bucket in range(_NUM_LENGTH_BUCKETS)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-prototype language classifier, with ``languages`` in alphabetical order.

    After calibration, ``thresholds`` holds each language's minimum score per length bucket.
    """

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    thresholds: dict[str, list[float]] = field(default_factory=dict)

    def calibrated(self, docs: DataFrame) -> Self:
        """Return a copy with thresholds calibrated on ``docs``, the full training set.

        Scoring is leave-one-out: each text is subtracted from its language's prototype so that it
        scores like unseen text.
        """
        require_columns(docs, ["text", "lang"])
        encoder = self.encoder
        prototypes = self.prototypes
        language_to_index = {language: i for i, language in enumerate(self.languages)}

        @arrow_udf("double")
        def leave_one_out_score_udf(languages: pa.Array, texts: pa.Array) -> pa.Array:
            labels, scores = iter(languages.to_pylist()), []
            for text_batch in _iter_batches(texts.to_pylist()):
                profiles = encoder.profiles(text_batch)
                loo_prototypes = (
                    prototypes[[language_to_index[next(labels)] for _ in text_batch]]
                    - profiles
                )
                similarities = (
                    _l2_normalize(profiles) * _l2_normalize(loo_prototypes)
                ).sum(axis=1)
                # Rounding keeps cardinality low, so the exact percentile needs little memory.
                scores.append(
                    pa.array(similarities.round(3), mask=~profiles.any(axis=1))
                )
            return pa.concat_arrays(scores)

        label = col("lang").cast("string")
        scored_df = docs.filter(label.isin(list(language_to_index))).select(
            label.alias("lang"),
            _length_bucket().alias("band"),
            leave_one_out_score_udf(label, text_bytes()).alias("own"),
        )
        quartiles = defaultdict(dict)
        for row in (
            scored_df.groupBy("lang", "band").agg(percentile("own", 0.25)).collect()
        ):
            language, bucket, quartile = row
            if quartile is not None:
                quartiles[language][bucket] = quartile
        return replace(
            self,
            thresholds={
                language: _compute_thresholds(by_bucket)
                for language, by_bucket in quartiles.items()
            },
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the language predicted from ``text`` as ``lang_pred`` and its cosine as ``score``.

        Ties go to the first language, and negative similarities are clipped to 0. Null texts and
        texts without letters get ``und`` and 0, as do all texts if the model has no languages. All
        rows and columns are preserved, except that existing columns with these names are replaced.
        """
        require_columns(docs, ["text"])
        prediction = self._guess()
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def keep_recognized(
        self,
        docs: DataFrame,
        min_score: float = 0.05,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose text is in one of ``languages`` (default: all trained languages).

        A text that shares no n-gram with a language scores around 0, with a standard deviation of
        ``1 / sqrt(dimensions)``, and the default ``min_score`` is above that noise level. A single
        short word can score just as low in its own language, so texts shorter than
        ``MIN_CLASSIFIABLE_LENGTH`` characters skip the score check.

        Languages with the same script share enough n-grams to exceed ``min_score``. A calibrated
        identifier therefore also applies the threshold for the text's length bucket, unless the
        row's ``lang`` is one of the trained languages.
        """
        require_columns(docs, ["text"])
        prediction = self._guess()
        allowed_languages = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        required_score = lit(min_score)
        if self.thresholds:
            threshold_map = from_json(
                lit(json.dumps(self.thresholds)), "map<string, array<double>>"
            )
            threshold = get(
                try_element_at(threshold_map, prediction["language"]), _length_bucket()
            )
            label = col("lang") if "lang" in docs.columns else lit(None)
            has_known_label = label.cast("string").isin(list(self.languages))
            required_score = when(has_known_label, required_score).otherwise(
                greatest(required_score, threshold)
            )
        passes_score_check = (prediction["score"] >= required_score) | (
            length("text") < MIN_CLASSIFIABLE_LENGTH
        )
        return docs.filter(
            prediction["language"].isin(sorted(allowed_languages)) & passes_score_check
        )

    def _guess(self) -> Column:
        encoder = self.encoder
        prototypes = _l2_normalize(self.prototypes)
        labels = np.array([*self.languages, UNDETERMINED], object)

        def predict_batch(texts: Sequence[bytes]) -> pa.StructArray:
            profiles = _l2_normalize(encoder.profiles(texts))
            # argmax selects the UNDETERMINED column only if the profile is empty or there are no
            # trained languages.
            undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
            similarities = np.column_stack(
                [profiles @ prototypes.T, undetermined_scores]
            )
            best_indices = similarities.argmax(axis=1)
            scores = np.where(
                best_indices < len(prototypes), similarities.max(axis=1).clip(0, 1), 0.0
            )
            columns = [pa.array(labels[best_indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["language", "score"])

        @arrow_udf("language string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    predict_batch(text_batch)
                    for text_batch in _iter_batches(texts.to_pylist())
                ]
            )

        return predict_udf(text_bytes())


def train_language_identifier(
    docs: DataFrame, encoder: NgramEncoder | None = None
) -> LanguageIdentifier:
    """Train an identifier by summing the ``text`` profiles into one prototype per ``lang`` value.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    require_columns(docs, ["text", "lang"])
    encoder = encoder or NgramEncoder()

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profile_sums = defaultdict(int)
        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, text in zip(*batch.to_pydict().values(), strict=True):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                profile_sums[language] += sum(
                    encoder.profiles(text_batch).sum(axis=0)
                    for text_batch in _iter_batches(texts)
                )
        for language, profile_sum in profile_sums.items():
            if profile_sum.any():
                yield pa.record_batch(
                    {"lang": [language], "profile": [profile_sum.astype(np.int64)]}
                )

    labelled_df = docs.filter(col("lang").isNotNull())
    labelled_df = labelled_df.select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    prototypes_df = (
        labelled_df.mapInArrow(
            sum_partition_profiles, "lang string, profile array<long>"
        )
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
    )
    prototype_rows = prototypes_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prototypes = np.array(
        [prototype for _, prototype in prototype_rows], float
    ).reshape(-1, encoder.dimensions)
    return LanguageIdentifier(
        encoder, tuple(language for language, _ in prototype_rows), prototypes
    )
