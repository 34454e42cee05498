"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

Neither tokenizer merges across the single space before a word. Texts are therefore split at those
boundaries, and each worker encodes only the words missing from its cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gravida.llm.arrays import SPACE, get_bytes_and_offsets, sizes_to_offsets
from gravida.llm.bpe import DEFAULT_TOKENIZER_FILE, Vocabulary

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Number of words passed to a tokenizer library per call.
ENCODE_BATCH_SIZE = 512

# Size limit of the per-worker word encoding cache. Entries are never evicted.
MAX_CACHE_BYTES = 2**25

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with token byte lengths and per-text offsets."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialized tokenizers and their mappings from token id to bytes."""

    a_description: str
    b_model: bytes
    a_tokens: pa.Array
    b_tokens: pa.Array

    @classmethod
    def from_files(cls, a_path: str = "", b_path: str = "") -> TokenizerPair:
        """Load a ``tokenizers`` JSON file and a SentencePiece model.

        Defaults to the 50k and 32k tokenizers in ``$TOKENIZER_DIR``. Raises if a token could span
        two words.
        """
        a_path = a_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
        )
        b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE)
        model = Path(b_path).read_bytes()
        pieces = list(_iter_piece_bytes(SentencePieceProcessor(model_proto=model)))
        if any(re.search(rb"[^ ] ", piece) for piece in pieces):
            raise ValueError("The pieces must be split at white space")
        a_tokens = pa.array(Vocabulary.from_file(a_path).tokens)
        return cls(Path(a_path).read_text("utf-8"), model, a_tokens, pa.array(pieces))

    def __reduce__(self):
        return type(self), (
            self.a_description,
            self.b_model,
            self.a_tokens,
            self.b_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text, prefixed with a space, with both tokenizers.

        ``texts`` must not contain nulls. A text yields no tokens if it is empty or does not
        round-trip through both tokenizers.
        """
        words, word_offsets = _words(texts)
        distinct_words, a_ids, b_ids, is_lossless = self._encodings(words.dictionary)
        word_indices = pc.index_in(words.dictionary, distinct_words).to_numpy()[
            words.indices.to_numpy()
        ]
        is_lossy = ~is_lossless.to_numpy(zero_copy_only=False)
        is_valid_text = (
            np.diff(sizes_to_offsets(is_lossy[word_indices])[word_offsets]) == 0
        )
        word_counts = np.diff(word_offsets)
        word_indices = word_indices[np.repeat(is_valid_text, word_counts)]
        word_offsets = sizes_to_offsets(word_counts * is_valid_text)

        def gather_tokens(encodings: pa.ListArray, vocab: pa.Array) -> Tokens:
            ordered_encodings = encodings.take(word_indices)
            ids = ordered_encodings.flatten().to_numpy()
            offsets = ordered_encodings.offsets.to_numpy()[word_offsets].astype(
                np.int64
            )
            return Tokens(ids, pc.binary_length(vocab).to_numpy()[ids], offsets)

        return gather_tokens(a_ids, self.a_tokens), gather_tokens(b_ids, self.b_tokens)

    def _encodings(self, words: pa.Array) -> list[pa.Array]:
        """Encode distinct words, reusing cached results.

        Returns the words in arbitrary order, their A and B ids, and whether both round-trip.
        """
        cache_hits, new_words = [], words
        if self._memo:
            cache = pa.concat_tables(self._memo)
            cache_hits.append(cache.filter(pc.is_in(cache["word"], words)))
            new_words = words.filter(
                pc.invert(pc.is_in(words, cache_hits[0]["word"].combine_chunks()))
            )
        a_ids = _encode_in_batches(self._encode_a, new_words)
        b_ids = _encode_in_batches(self._encode_b, new_words)
        is_lossless = pc.and_(
            _matches_word_bytes(a_ids, self.a_tokens, new_words),
            _matches_word_bytes(b_ids, self.b_tokens, new_words),
        )
        encoded = pa.table(
            {"word": new_words, "a": a_ids, "b": b_ids, "is_spelt": is_lossless}
        )
        if (
            len(new_words)
            and sum(table.nbytes for table in [*self._memo, encoded]) <= MAX_CACHE_BYTES
        ):
            self._memo.append(encoded)
        return [
            column.combine_chunks()
            for column in pa.concat_tables([*cache_hits, encoded]).columns
        ]

    @cached_property
    def _memo(self) -> list[pa.Table]:
        return []

    @cached_property
    def _a(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.a_description)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b_model)

    def _encode_a(self, words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(words, add_special_tokens=False)
        ]

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        """Encode words without their leading space, since SentencePiece adds its own."""
        return self._b.encode([word[1:] for word in words], num_threads=1)


def _iter_piece_bytes(model: SentencePieceProcessor) -> Iterable[bytes]:
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            yield bytes([int(piece.strip("<>"), 16)])
        else:
            yield piece.replace(SPACE_MARKER, " ").encode()


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into space-prefixed words, and return them with per-text word offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], SPACE)
    offsets = offsets + sizes_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[:-2] != SPACE)
        & (data[1:-1] == SPACE)
        & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], words: pa.Array
) -> pa.ListArray:
    strings = words.to_numpy(zero_copy_only=False)
    starts = range(0, len(words) + 1, ENCODE_BATCH_SIZE)
    encoded_batches = (
        encode(strings[start : start + ENCODE_BATCH_SIZE].tolist()) for start in starts
    )
    return pa.concat_arrays(
        [pa.array(ids, pa.list_(pa.int32())) for ids in encoded_batches]
    )


def _matches_word_bytes(
    encodings: pa.ListArray, vocab: pa.Array, words: pa.Array
) -> pa.Array:
    """Check whether each encoding's concatenated token bytes equal the original word."""
    token_bytes = pa.ListArray.from_arrays(
        encodings.offsets, vocab.take(encodings.flatten())
    )
    return pc.equal(pc.binary_join(token_bytes, b""), words.cast(pa.binary()))
