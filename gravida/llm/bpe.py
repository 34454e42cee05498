"""Byte-level BPE encoding and decoding without replaying merges.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix. Every prefix
therefore has exactly one valid last token: the one that ends there and is compatible with the
preceding token, meaning BPE would leave that pair unchanged. An Aho-Corasick automaton lists the
tokens that end at each byte, a pair compatibility check selects one, and the ids are recovered by
backtracking. Encoding takes linear time, even for a megabyte-long word.
"""

from __future__ import annotations

import json
import math
import os
import re
import sys
import weakref
from array import array
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field, replace
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from gravida.llm.arrays import sizes_to_offsets
from gravida.llm.documents import valid_utf8_text, with_struct_fields
from gravida.llm.execution import prepare_workers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer pattern, which splits text into independently encoded words.
PRETOKENIZE_PATTERN = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_CACHE_ENTRIES = 2**19
MAX_CACHED_WORD_LENGTH = 32

_ROOT = 0


@cache
def _get_unsupported_letters() -> str:
    """Return letters and digits from Unicode versions newer than ``tokenizers`` supports."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    non_alnum = code_points[~np.strings.isalnum(code_points.view("U1"))].tobytes()
    newer_letters = regex.findall(
        r"[\p{L}\p{N}]", non_alnum.decode("utf-32-le", "ignore")
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return "".join(
        letter for letter in newer_letters if len(pre_tokenize(f"!{letter}")) == 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges as (left, right, result) ids, and added tokens.

    Characters in ``not_letters`` are pre-tokenized as punctuation, regardless of their current
    Unicode category.
    """

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]
    not_letters: str = field(default_factory=_get_unsupported_letters)

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, by default the 50k vocabulary in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` unless the file describes plain byte-level BPE. Truncation and padding
        settings are ignored.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            "rb",
        ) as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for name, token in (ids | added).items():
            tokens[token] = (
                name.encode() if name in added else bytes(map(char_to_byte.get, name))
            )
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        defined_ids = {ids[character] for character in char_to_byte}
        for left, right, token in merges:
            if token in defined_ids or not {left, right} <= defined_ids:
                raise ValueError("Each merge must make a new token from earlier ones")
            defined_ids.add(token)
        return cls(tokens, merges, added)

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this vocabulary, built lazily once per worker."""
        return Encoder(self)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a column without nulls."""
        ids = [self.encoder.encode(text.as_py()) for text in texts]
        offsets = sizes_to_offsets([*map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int32), *ids])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text.

        Null and unknown ids are skipped, a null list decodes to null, and invalid UTF-8 is replaced
        with U+FFFD.
        """
        token_bytes = pa.array([*self.tokens, b""])
        empty_id = len(self.tokens)
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        pieces = token_bytes.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        grouped = pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null())
        joined = (data.as_py() for data in pc.binary_join(grouped, b""))
        return pa.array(
            [data and data.decode(errors="replace") for data in joined], pa.string()
        )


class Encoder:
    """Encodes text with one vocabulary, memoizing intermediate results in bounded caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # The range check rejects nearly every character before the long character class is tried.
        masked_chars = vocabulary.not_letters + chr(sys.maxunicode)
        self._not_letter = re.compile(
            f"[{min(masked_chars)}-{max(masked_chars)}](?<=[{masked_chars}])"
        )
        self._merges = vocabulary.merges
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._size = len(vocabulary.tokens)
        self._rank_of_pair = {
            a * self._size + b: n for n, (a, b, _) in enumerate(self._merges)
        }
        self._rank = [-1] * self._size
        # A token that BPE does not produce from its own bytes cannot appear in any encoding.
        reachable = {token for token, length in enumerate(self._lengths) if length == 1}
        reachable -= set(self._added.values())
        for rank, (left, right, token) in enumerate(self._merges):
            self._rank[token] = rank
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        self._build_automaton({vocabulary.tokens[token]: token for token in reachable})
        # Avoid a reference cycle so that workers free the encoder as soon as the query finishes.
        weak_self = weakref.proxy(self)
        self._steps = _BoundedCache(lambda step: weak_self._follow(*divmod(step, 256)))
        self._compatible = _BoundedCache(
            lambda pair: weak_self._stay_apart(*divmod(pair, weak_self._size))
        )
        self._words = _BoundedCache(
            lambda word: weak_self._encode_word(word),
            lambda word: len(word) <= MAX_CACHED_WORD_LENGTH,
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text. Added tokens, such as end-of-text, keep their own ids."""
        packed_ids = []
        for i, part in enumerate(self._split_added.split(text)):
            if i % 2:
                packed_ids.append(array("i", [self._added[part]]).tobytes())
            else:
                packed_ids += map(self._words.__getitem__, self._split_words(part))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def _split_words(self, text: str) -> list[str]:
        masked, num_replaced = self._not_letter.subn("!", text)
        words = PRETOKENIZE_PATTERN.findall(masked, concurrent=False)
        if not num_replaced:
            return words
        offsets = [0, *accumulate(map(len, words))]
        return [text[start:end] for start, end in zip(offsets, offsets[1:])]

    def _encode_word(self, word: str) -> bytes:
        transitions = self._steps
        outputs = self._endings
        compatible = self._compatible
        vocab_size = self._size
        last_tokens, state = [None], _ROOT
        for end, byte in enumerate(word.encode(), 1):
            state = transitions[state * 256 + byte]
            for token, length in outputs[state]:
                if (
                    length == end
                    or compatible[last_tokens[-length] * vocab_size + token]
                ):
                    last_tokens.append(token)
                    break
        ids, end = array("i"), len(last_tokens) - 1
        while end:
            ids.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return ids[::-1].tobytes()

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order. The pair exposed at the boundary must not take
        priority over the merge just undone. On equal ranks, BPE merges the leftmost pair first.
        """
        while self._rank_of_pair.get(left * self._size + right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._merges[self._rank[left]][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._merges[self._rank[right]][0]
            else:
                return True
        return False

    def _build_automaton(self, ids: dict[bytes, int]) -> None:
        """Build an Aho-Corasick state per token prefix, with its suffix link and output tokens."""
        prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._edges, self._links, self._endings = {}, [_ROOT], [()]
        for prefix in prefixes[1:]:
            parent, byte = states[prefix[:-1]], prefix[-1]
            suffix_link = self._follow(self._links[parent], byte)
            exact_match = ((ids[prefix], len(prefix)),) if prefix in ids else ()
            self._edges[parent * 256 + byte] = states[prefix]
            self._links.append(suffix_link)
            self._endings.append(exact_match + self._endings[suffix_link])

    def _follow(self, state: int, byte: int) -> int:
        while state != _ROOT and state * 256 + byte not in self._edges:
            state = self._links[state]
        return self._edges.get(state * 256 + byte, _ROOT)


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, an empty array for null or empty text. Requires no shuffle.

    If ``decode`` is true, also add the ``decoded`` column of ``with_decoded_text`` without starting
    a second Python worker.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    fields = {"token_ids": "array<int>", **({"decoded": "string"} if decode else {})}

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        columns = [ids, broadcast_vocab.value.decode(ids)] if decode else [ids]
        return pa.StructArray.from_arrays(columns, list(fields))

    return with_struct_fields(docs, encode(valid_utf8_text()), *fields)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column by applying ``Vocabulary.decode`` to ``token_ids``."""
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return df.withColumn("decoded", decode("token_ids"))


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    prepare_workers(df.sparkSession)
    # Broadcast a copy to avoid serializing any encoder cached on the caller's instance.
    return df.sparkSession.sparkContext.broadcast(replace(vocabulary))


class _BoundedCache(dict):
    """A memoization cache that clears itself when full to bound memory use."""

    def __init__(
        self, compute: Callable, should_cache: Callable[..., bool] = lambda _: True
    ):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if self._worth_keeping(key):
            self[key] = value
        return value


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
