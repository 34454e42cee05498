"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts, counted from labelled texts. A text is assigned
to the language whose tree encodes it in the fewest bits. Each byte is predicted from the longest
context it was observed in, and every longer context costs an escape (method C with exclusion;
Moffat, 1990). Texts are normalized to lowercase letters, since digits and markup do not indicate
the language.

A text may also be in a language that was not in the training data. This case is modelled by the
pooled letter frequencies of all trained languages, which win when no tree's contexts help.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravida.llm.arrays import (
    run_start_mask,
    iter_chunks,
    normalize_texts,
    sizes_to_offsets,
    slice_rows_by_bytes,
)
from gravida.llm.documents import document_key, valid_utf8_text, with_struct_fields
from gravida.llm.execution import map_batches, prepare_workers
from gravida.sources.scratch import stored

UNDETERMINED = "und"

# Prior penalty in bits for an unknown language, so that a word or two is not enough evidence.
FOREIGN_PRIOR_BITS = 10

# Cost in bits per byte of a script not seen in training.
FOREIGN_SCRIPT_BITS = 8

MAX_LANGUAGES = 512
MAX_MODEL_GRAMS = 2**24

# A context, its next byte and a position in the chunk are packed into one 63-bit sort key.
MAX_ORDER = 4
_POSITION_BITS = 20
CHUNK_BYTES = 2**_POSITION_BITS

# This byte never occurs in UTF-8, so it can mark the start of a text in a context.
_START_BYTE = 0xFF


class ContextTree:
    """Static PPM statistics for one language, stored as sorted arrays per context length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """``ngrams`` are the distinct strings of ``order`` + 1 bytes, as big-endian integers."""
        self.levels = []
        prev_ngrams = prev_probs = None
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, context_ids, num_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, level_counts) + num_symbols
            # An escape excludes this context's bytes, so renormalize the shorter context without them.
            if length:
                excluded_probs = prev_probs[
                    np.searchsorted(prev_ngrams, _last_bytes(level_ngrams, length))
                ]
                remaining_mass = 1 - np.bincount(context_ids, excluded_probs)
            else:
                remaining_mass = 1 - num_symbols / 256
            prev_ngrams = level_ngrams
            prev_probs = level_counts / totals[context_ids]
            escape_bits = -np.log2(num_symbols / totals / remaining_mass)
            self.levels.append(
                (level_ngrams, -np.log2(prev_probs), contexts, escape_bits)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in reversed(range(len(self.levels))):
            level_ngrams, symbol_bits, contexts, escape_bits = self.levels[length]
            suffixes = _last_bytes(ngrams[pending], length + 1)
            indices, found = _search_sorted(level_ngrams, suffixes)
            bits[pending] += symbol_bits[indices] * found
            pending = pending[~found]
            indices, found = _search_sorted(contexts, suffixes[~found] >> 8)
            bits[pending] += escape_bits[indices] * found
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree per language, plus an order-0 background model of all languages."""

    order: int
    trees: dict[str, ContextTree]
    background: ContextTree

    def code_lengths(
        self, normalized_texts: list[str], *extra_trees: ContextTree
    ) -> np.ndarray:
        """Return code lengths in bits, with a row per text and a column per language or extra tree."""
        trees = [*self.trees.values(), *extra_trees]
        lengths = np.zeros((len(normalized_texts), len(trees)))
        for ngrams, text_indices in _iter_ngrams(normalized_texts, self.order):
            packed = np.sort(ngrams << _POSITION_BITS | np.arange(len(ngrams)))
            ngrams = packed >> _POSITION_BITS
            text_indices = text_indices[packed & (CHUNK_BYTES - 1)]
            run_starts = np.flatnonzero(run_start_mask(ngrams))
            run_lengths = np.diff(run_starts, append=len(ngrams))
            for column, tree in enumerate(trees):
                bits = np.repeat(tree.bits(ngrams[run_starts]), run_lengths)
                lengths[:, column] += np.bincount(
                    text_indices, bits, len(normalized_texts)
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior, allowing for unknown languages."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for span in slice_rows_by_bytes(texts, CHUNK_BYTES) if self.trees else ():
            normalized_texts = normalize_texts(texts[span], keep_digits=False)
            sizes = np.array([len(text.encode()) for text in normalized_texts])
            non_empty = np.flatnonzero(sizes)
            lengths = self.code_lengths(normalized_texts, self.background)[non_empty]
            bits = lengths[:, :-1]
            foreign_bits = [lengths[:, -1], FOREIGN_SCRIPT_BITS * sizes[non_empty]]
            log_evidence = np.logaddexp2.reduce(
                [*-bits.T, *-np.add(foreign_bits, FOREIGN_PRIOR_BITS)]
            )
            languages[span][non_empty] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[span][non_empty] = np.exp2(-bits.min(axis=1) - log_evidence)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_models(
    labelled_df: DataFrame, *, order: int = MAX_ORDER, rows_per_language: int = 1000
) -> LanguageModels:
    """Train a model with contexts of up to ``order`` bytes on a bounded sample of each ``lang``.

    Up to ``rows_per_language`` full texts are sampled by hash, so the result does not depend on
    partitioning. Rows with no language or no letters are ignored, and duplicate rows count once.
    Raises if the model is too large to broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order is 0 to {MAX_ORDER}, not {order}")
    sample_df = _sample_per_language(labelled_df, rows_per_language)
    partial_counts = map_batches(
        sample_df, partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    ngram_counts = stored(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    if ngram_counts.count() > MAX_MODEL_GRAMS:
        raise ValueError("The model is too large: lower order or rows_per_language")
    table, trees = ngram_counts.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            lang_table["gram"].to_numpy(), lang_table["n"].to_numpy(), order
        )
    background = ContextTree(table["gram"].to_numpy(), table["n"].to_numpy(), order=0)
    return LanguageModels(order, trees, background)


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full text.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if no language was
    trained. Texts in an unknown language score near 0. Ties are broken alphabetically by language.
    No shuffle is required.
    """
    prepare_workers(docs.sparkSession)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_models.value.predict(texts)

    return with_struct_fields(docs, predict(valid_utf8_text()), "lang_pred", "score")


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    texts = labelled_df.select(
        document_key(), F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    valid_df = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    candidates = stored(valid_df.select("key", "lang").distinct())
    lang_counts = stored(candidates.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Rank only the rows that could plausibly be sampled, so that no language becomes a hot key.
    uniform_hash = F.xxhash64("key") / float(2**64) + 0.5
    expected_rank = uniform_hash * F.col("count")
    prefiltered_df = candidates.join(F.broadcast(lang_counts), "lang").filter(
        expected_rank <= 2 * sample_size + 50
    )
    sample_window = Window.partitionBy("lang").orderBy(uniform_hash, "key")
    sampled_keys = prefiltered_df.withColumn(
        "turn", F.row_number().over(sample_window)
    ).filter(F.col("turn") <= sample_size)
    sample_df = texts.join(F.broadcast(sampled_keys), ["key", "lang"], "left_semi")
    return sample_df.distinct().select("lang", "text")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            for ngrams, _ in _iter_ngrams(
                normalize_texts(texts, keep_digits=False), order
            ):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _iter_ngrams(
    normalized_texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams (a byte and the ``order`` bytes before it) with their text indices."""
    encoded = [
        bytes([_START_BYTE] * order) + text.encode() for text in normalized_texts
    ]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = sizes_to_offsets([*map(len, encoded)])
    for start in range(order, len(data), CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, len(data))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(normalized_texts)), np.diff(offsets.clip(start, end))
        )
        is_text_byte = data[start:end] != _START_BYTE
        yield ngrams[is_text_byte], text_indices[is_text_byte]


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values[:-1], targets)
    return indices, sorted_values[indices] == targets
