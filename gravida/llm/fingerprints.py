"""Order MinHash: text fingerprints that, like edit distance, are sensitive to word order.

A k-mer is a run of ``k`` words, tagged with its occurrence number so that repetition counts. For
each hash function, the few k-mers with the smallest hashes are sorted back into text order and
hashed as a tuple (Marçais, DeBlasio, Pandey and Kingsford, 2019). Two texts match on a tuple
only if they contain those k-mers in the same order.

The hash functions are rotations of a single hash ring. Each rotation is a random ordering, but all
of them share one sort. The implementation uses only column expressions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.expressions import count_below, indices, let

# Thai, Chinese and Japanese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"฀-๿⺀-鿿"
WORD_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

DIGITS_PER_TUPLE = 8

# A hash and a position are packed into one integer for sorting, with the position in the low bits.
_POSITION_BITS = 31
_HASH_BITS = 32


def with_fingerprint(docs: DataFrame, **options: int) -> DataFrame:
    """Add a ``fingerprint`` column for each text. ``options`` are passed to ``order_minhash``."""
    return docs.withColumn("fingerprint", order_minhash(F.col("text"), **options))


def order_minhash(
    text: Column, *, k: int = 2, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Compute the fingerprint of a full text as ``tuples`` groups of eight hexadecimal digits.

    Texts with the same word sequence have the same fingerprint, so null, empty and blank texts all
    match. Trailing k-mers are shorter than ``k``, and k-mers are reused if a text has too few to
    fill a tuple.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive")
    words = F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
    )

    def hash_kmers(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(
                word, *[F.get(words, i + n) for n in range(1, k)]
            ),
        )

    def hash_tuple(kmers: Column, ring: Column, start: Column) -> Column:
        ring_indices = [F.try_mod(start + n, F.size(ring)) for n in range(tuple_size)]
        sorted_positions = F.sort_array(
            F.array(*[_unpack_position(F.get(ring, i)) for i in ring_indices])
        )
        digest = F.xxhash64(
            F.transform(sorted_positions, lambda pos: F.get(kmers, pos.cast("int")))
        )
        return F.lpad(F.hex(F.shiftrightunsigned(digest, 32)), DIGITS_PER_TUPLE, "0")

    def build_signature(kmers: Column, ring: Column) -> Column:
        step = 2 ** (_HASH_BITS + _POSITION_BITS) // tuples - 1
        offsets = F.transform(
            indices(F.lit(tuples)), lambda rotation: rotation.cast("long") * step
        )
        starts = F.transform(offsets, lambda offset: count_below(ring, offset))
        return F.array_join(
            F.transform(starts, lambda start: hash_tuple(kmers, ring, start)), ""
        )

    kmers = let(words, hash_kmers)
    return F.lower(
        let(
            kmers,
            lambda kmers: let(
                _build_hash_ring(kmers), lambda ring: build_signature(kmers, ring)
            ),
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples, from 0 to 1, or null if either input is null."""

    def split_tuples(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f".{{{DIGITS_PER_TUPLE}}}"), 0)

    matches = F.zip_with(split_tuples(left), split_tuples(right), lambda a, b: a == b)
    num_matches = F.array_size(F.filter(matches, lambda is_match: is_match))
    return F.try_divide(num_matches * DIGITS_PER_TUPLE, F.length(left))


def _build_hash_ring(kmers: Column) -> Column:
    """Return packed k-mer positions, sorted by a hash of each k-mer and its occurrence number."""

    def rehash_by_occurrence(sorted_entries: Column) -> Column:
        def rehash(entry: Column, i: Column) -> Column:
            kmer = _unpack_hash(entry)
            prior_count = i - count_below(
                sorted_entries, F.shiftleft(kmer, _POSITION_BITS)
            )
            occurrence = F.when(
                _unpack_hash(F.get(sorted_entries, i - 1)) == kmer, prior_count
            ).otherwise(0)
            return _pack_entry(F.xxhash64(kmer, occurrence), _unpack_position(entry))

        return F.sort_array(F.transform(sorted_entries, rehash))

    return let(F.sort_array(F.transform(kmers, _pack_entry)), rehash_by_occurrence)


def _pack_entry(digest: Column, position: Column) -> Column:
    high_bits = F.shiftrightunsigned(digest, 64 - _HASH_BITS)
    return F.shiftleft(high_bits, _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return F.shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1)
