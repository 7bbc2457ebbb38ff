"""Hierarchical language identification using linear support vector machines (SVMs) on hashed character n-grams.

One-vs-rest SVMs select the language family. One-vs-one SVMs then vote on the language within that family, so each only
has to separate two closely related languages. Every SVM is trained in its own task on a bounded sample. Prediction
uses the full text and requires no shuffle.
"""

import itertools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from treadline.llm.arrays import (
    decode_code_points,
    split_long_text,
    iter_batch_slices,
    make_struct_array,
)
from treadline.llm.characters import folding
from treadline.llm.tasks import Arrays, Batches, add_columns, map_batches, valid_utf8

UNDETERMINED = "und"
MAX_EXAMPLES = 6000
MAX_LANGUAGES = 500
MIN_SCORE = 0.1

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES, _ROW_BYTES = 1 << 18, 1 << 12
_COST, _TOLERANCE, _MAX_EPOCHS = 1.0, 0.05, 50

# 2^32 divided by the golden ratio, rounded to an odd number.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed within-word character n-grams per text, padding each word with a separator on both sides."""
    code_points, text_offsets = decode_code_points(texts)
    folded = np.pad(
        np.insert(folding(keep_digits=False).take(code_points), text_offsets[:-1], 0),
        (0, _MAX_NGRAM_LENGTH),
    )
    size = len(folded) - _MAX_NGRAM_LENGTH
    is_letter = folded > 0
    # N-grams that cross a word boundary go to bin 0, which is discarded.
    bin_offsets = np.repeat(
        1 + _NUM_FEATURES * np.arange(len(texts), dtype=np.uint32),
        np.diff(text_offsets) + 1,
    )
    bins = np.empty((_MAX_NGRAM_LENGTH, size), np.intp)
    hashes = np.zeros(size, np.uint32)
    within_word = True
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes
            ^ hashes >> np.uint32(15)
            ^ folded[offset : offset + size] + np.uint32(1)
        ) * _HASH_MULTIPLIER
        if offset < 2:
            is_valid = is_letter[:size] | is_letter[offset : offset + size]
        else:
            is_valid = within_word = (
                within_word & is_letter[offset - 1 : offset - 1 + size]
            )
        bins[offset] = (
            bin_offsets + (hashes >> np.uint32(32 - _FEATURE_BITS))
        ) * is_valid
    return np.bincount(bins.ravel(), minlength=1 + _NUM_FEATURES * len(texts))[
        1:
    ].reshape(len(texts), _NUM_FEATURES)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative n-gram frequencies (unit L2 norm), or zeros for texts with no letters."""
    counts = sum(
        _count_ngrams(chunk).astype(np.float32)
        for chunk in split_long_text(texts, _BATCH_BYTES)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_svm(examples: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Fit a squared hinge loss SVM by dual coordinate descent (Hsieh et al., 2008) on sparse, label-signed examples."""
    examples = list(examples)
    regularization = 0.5 / _COST
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                float(weights.take(indices) @ values) - 1 + regularization * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + regularization)):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _fit_svms(batches: Batches) -> Batches:
    def iter_examples() -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in iter_batch_slices(batch["bytes"], _BATCH_BYTES, _ROW_BYTES):
                signed = _extract_features(batch["bytes"][rows]) * batch["sign"][
                    rows
                ].to_numpy()[:, None].astype(np.float32)
                for svm_id, vector in zip(batch["machine"][rows].to_pylist(), signed):
                    indices = np.flatnonzero(vector).astype(np.uint16)
                    yield svm_id, indices, vector[indices]

    for svm_id, group in itertools.groupby(
        iter_examples(), key=lambda example: example[0]
    ):
        yield pa.record_batch(
            {
                "machine": [svm_id],
                "weights": [_fit_svm(example[1:] for example in group)],
            }
        )


def _build_binary_problems(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return each SVM's (positive, negative) languages: one-vs-rest per family, then one-vs-one within each family."""
    all_languages = [language for family in families for language in family]
    one_vs_rest = [
        (family, [language for language in all_languages if language not in family])
        for family in families
    ]
    return one_vs_rest + [
        ([pos], [neg])
        for family in families
        for pos, neg in itertools.combinations(family, 2)
    ]


def _sample_per_language(
    labelled: DataFrame, label_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. A coarse prefilter keeps the shuffle small."""
    label_count = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )[col("label")]
    candidates = (
        labelled.filter(pmod("draw", label_count) < 2 * max_per_language)
        .select("label", "bytes")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(xxhash64("bytes")))
    return candidates.withColumn("place", rank).filter(col("place") <= max_per_language)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier holding the languages grouped by family and one 32 kB weight vector per SVM."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        max_examples: int = MAX_EXAMPLES,
        families: Mapping[str, Iterable[str]] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on at most `max_examples` full texts, with an equal quota per language.

        Rows with a null label or no letters are skipped, and texts are deduplicated within each language.
        """
        valid_documents = documents.filter(
            col(label_column).isNotNull() & col(text_column).rlike(r"\p{L}")
        )
        columns = col(label_column).cast("string").alias("label"), valid_utf8(
            text_column
        ).alias("bytes")
        labelled = valid_documents.select(
            *columns, xxhash64(lit(0), text_column).alias("draw")
        )
        label_counts = dict(
            labelled.groupBy("label")
            .agg(approx_count_distinct("draw"))
            .head(MAX_LANGUAGES + 1)
        )
        if len(label_counts) > min(MAX_LANGUAGES, max_examples):
            raise ValueError(
                f"The column {label_column} has too many different values to name languages."
            )
        if len(label_counts) < 2:
            return cls(
                [[language] for language in label_counts],
                np.zeros((len(label_counts), _NUM_FEATURES), np.float32),
            )

        known_families = [
            sorted(label_counts.keys() & members) for members in families.values()
        ]
        ungrouped = label_counts.keys() - {
            language for members in known_families for language in members
        }
        grouped = sorted(
            [*filter(None, known_families), *([language] for language in ungrouped)]
        )
        problems = _build_binary_problems(grouped)
        assignments = [
            {"label": language, "machine": svm_id, "sign": sign}
            for svm_id, classes in enumerate(problems)
            for sign, class_languages in zip((1, -1), classes)
            for language in class_languages
        ]
        assignments = broadcast(
            documents.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        )
        examples = _sample_per_language(
            labelled, label_counts, max_examples // len(label_counts)
        ).join(assignments, "label")
        partitioned = examples.repartitionById(
            len(problems), col("machine").cast("int")
        )
        ordered = partitioned.sortWithinPartitions("machine", "label", "place")
        weights_by_svm = dict(
            map_batches(
                ordered, _fit_svms, "machine long, weights array<float>"
            ).collect()
        )
        weights = [
            weights_by_svm.get(svm_id, [0] * _NUM_FEATURES)
            for svm_id in range(len(problems))
        ]
        return cls(grouped, np.array(weights, np.float32))

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred` and a confidence `score` from 0 to 1 that increases with the minimum decision margin.

        Null texts and texts with no letters get `und` and 0, as do all texts if the model has no languages. Tied votes
        are broken by the largest minimum margin, then alphabetically.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def classify_batches(batches: Arrays) -> Arrays:
            return map(broadcast_model.value.classify, batches)

        schema = "lang_pred string, score double"
        return add_columns(
            documents,
            valid_utf8(text_column),
            classify_batches,
            schema,
            _BATCH_BYTES,
            _ROW_BYTES,
        )

    def keep_identified(
        self,
        documents: DataFrame,
        text_column: str = "text",
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to documents that contain a letter and, if the model has any languages, score at least `min_score`."""
        if not self.families:
            return documents.filter(col(text_column).rlike(r"\p{L}"))
        predictions = self.predict(
            documents.select(struct("*").alias("row")), f"row.{text_column}"
        )
        return predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        ).select("row.*")

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `predict` output columns for one small Arrow batch."""
        features = _extract_features(texts)
        margins = features @ self.weights.T
        has_letter = features.any(axis=1)
        family_margins = margins[:, : len(self.families)]
        pair_margins = iter(margins.T[len(self.families) :])
        languages = np.full(len(texts), UNDETERMINED, object)
        min_margins = np.zeros(len(texts))
        for family_id, family in enumerate(self.families):
            rows = np.flatnonzero(
                has_letter & (family_margins.argmax(axis=1) == family_id)
            )
            runner_up = np.delete(family_margins[rows], family_id, axis=1).max(
                axis=1, initial=-np.inf
            )
            margin_matrix = np.full((len(rows), len(family), len(family)), np.inf)
            for i, j in itertools.combinations(range(len(family)), 2):
                margin_matrix[:, i, j] = next(pair_margins)[rows]
                margin_matrix[:, j, i] = -margin_matrix[:, i, j]
            min_pair_margins = margin_matrix.min(axis=2)
            winners = (
                (margin_matrix > 0).sum(axis=2) + np.tanh(min_pair_margins) / 2
            ).argmax(axis=1)
            languages[rows] = np.array(family, object)[winners]
            min_margins[rows] = np.minimum(
                (family_margins[rows, family_id] - runner_up) / 2,
                min_pair_margins[np.arange(len(rows)), winners],
            )
        return make_struct_array(
            lang_pred=pa.array(languages, pa.string()),
            score=np.tanh(2 * np.maximum(min_margins, 0)),
        )
