"""A word unigram model with additive smoothing, used as the baseline for evaluating other language models."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, log10, when

from treadline.llm.arrays import (
    count_values,
    flatten_strings,
    unflatten_strings,
    make_list_array,
    lengths_to_offsets,
    split_long_text,
    segment_sums,
)
from treadline.llm.characters import lower_ascii
from treadline.llm.hash_table import SHORT_STRING_BYTES, HashTable, pack_string_keys
from treadline.llm.relations import salted_join
from treadline.llm.scoring import LocalScorer, count_keys, most_frequent
from treadline.llm.tasks import Batches, iter_text_chunks

SMOOTHING = 0.1

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and per-text offsets into it."""
    data, offsets = flatten_strings(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(np.insert(in_word, offsets, False)))
    words = unflatten_strings(
        lower_ascii(data[in_word]),
        lengths_to_offsets(boundaries[1::2] - boundaries[::2]),
    )
    return words, np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))


def _count_words(batches: Batches) -> Iterator[pa.Table]:
    for batch in filter(len, batches):
        yield pa.table({"key": [_END_TOKEN], "count": [len(batch)]})
        yield from (
            count_values(_split_words(chunk)[0]) for chunk in iter_text_chunks([batch])
        )


def _score_batch(
    table: HashTable, ends: int, mass: float, texts: pa.Array
) -> tuple[dict[str, np.ndarray], pa.ListArray]:
    hit_counts = 0
    score = np.log10((ends + SMOOTHING) / mass)
    rare_words = []
    rare_offsets = 0
    for chunk in split_long_text(texts):
        words, offsets = _split_words(chunk)
        scores, misses = table.get(pack_string_keys(words))
        miss_offsets = np.searchsorted(misses, offsets)
        hit_counts = hit_counts + np.diff(offsets - miss_offsets)
        score = score + segment_sums(scores, offsets)
        rare_offsets = rare_offsets + miss_offsets
        rare_words.append(words.take(misses))
    totals = {
        "n_tokens": hit_counts + 1,
        "n_known": hit_counts + (ends > 0),
        "base_score": score,
    }
    return totals, make_list_array(pa.concat_arrays(rare_words), rare_offsets)


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts of words (split on ASCII whitespace, A-Z lowercased) and one end-of-text token per text.

    Scoring a text yields `n_tokens`, `n_known` (tokens seen in training) and `base_score` (log10 probability). A null
    or empty text consists of only the end-of-text token.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int

    columns = ("n_tokens", "n_known", "base_score")
    key_type = "binary"

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> "UnigramModel":
        counts = count_keys(documents, text_column, _count_words, cls.key_type)
        end_count = F.sum(when(col("key") == lit(_END_TOKEN), col("count")))
        return cls(
            counts,
            *(
                total or 0
                for total in counts.agg(F.sum("count"), F.count("*"), end_count).first()
            )
        )

    @property
    def _mass(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def local_scorer(self, max_keys: int) -> LocalScorer:
        short_word_counts = self.counts.filter(length("key") <= SHORT_STRING_BYTES)
        top_words = (
            most_frequent(short_word_counts, max_keys)
            .toArrow()
            .sort_by([("count", "descending")])
        )
        scores = np.log10((top_words["count"].to_numpy() + SMOOTHING) / self._mass)
        return partial(
            _score_batch,
            HashTable(pack_string_keys(top_words["key"].combine_chunks()), scores),
            self.ends,
            self._mass,
        )

    def price(self, occurrences: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        return salted_join(
            occurrences, self.counts, ["key"], "number", "left"
        ).withColumns(
            {
                "n_tokens": lit(1),
                "n_known": (count > 0).cast("int"),
                "base_score": log10((count + SMOOTHING) / self._mass),
            }
        )
