"""Document scoring with a neural language model trained on the corpus.

Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
Token counts are exact and stay in a distributed table, whatever the vocabulary size. The network
predicts *symbols*: each frequent token has its own symbol, while the rest are hashed into shared
*shape* buckets by their first and last bytes. Tokens in a bucket split its probability in
proportion to their count plus one.

Training makes one pass over the tokens. Documents are hash-partitioned into shards of similar size.
Each round trains several shards in parallel from the current weights, and Spark averages the
results. The first round uses a single shard so that later shards share an aligned embedding space,
and the rounds then grow geometrically. The process depends only on the documents, so the result is
independent of partitioning and core count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import (
    GOLDEN_RATIO_64,
    EncodedWords,
    get_bytes_and_offsets,
    iter_chunks,
    sizes_to_offsets,
    dictionary_encode_words,
)
from gravida.llm.documents import (
    KEY_TYPE,
    join_document_results,
    document_key,
    text_or_empty,
)
from gravida.llm.execution import map_batches
from gravida.llm.log_bilinear import LogBilinear
from gravida.operators.joins import lookup
from gravida.session import shuffle_width
from gravida.sources.scratch import scratch_scope, stored

# Words never contain a space, so it can serve as the end-of-text token.
END_TOKEN = " "

NUM_SHAPE_BUCKETS = 1024

# Maximum total size in bytes of the tokens whose counts are broadcast.
MAX_BROADCAST_BYTES = 2**24

# Each training round has this many times as many shards as the previous round.
ROUND_GROWTH_FACTOR = 4

# Weights are averaged in fixed point with this unit, since integer sums are order-independent.
WEIGHT_UNIT = 2.0**-24

CHUNK_BYTES = 2**20


class Lexicon:
    """Counts of the most frequent tokens, and the mapping from any token to its symbol."""

    def __init__(
        self, top_tokens: pa.Table, shape_masses: np.ndarray, own_symbols: int
    ):
        """``shape_masses`` holds the sum of add-one smoothed token counts for each shape bucket."""
        top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
        self._tokens = top_tokens["token"].combine_chunks()
        self._counts = top_tokens["n"].combine_chunks()
        token_masses = self._counts[:own_symbols].to_numpy() + 1
        excluded_masses = np.bincount(
            _hash_token_shapes(self._tokens[:own_symbols]),
            token_masses,
            NUM_SHAPE_BUCKETS,
        )
        # Each shape bucket reserves a pseudocount of one for out-of-vocabulary tokens.
        masses = np.append(token_masses, shape_masses - excluded_masses + 1)
        order = np.argsort(-masses, kind="stable")
        self._own = len(token_masses)
        self._symbols = np.argsort(order)
        self.masses = masses[order]

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol of each token."""
        ranks = (
            pc.index_in(tokens, value_set=self._tokens[: self._own])
            .fill_null(-1)
            .to_numpy()
        )
        return self._symbols[
            np.where(ranks >= 0, ranks, self._own + _hash_token_shapes(tokens))
        ]

    def counts(self, tokens: pa.Array) -> np.ndarray:
        """Return the count of each token, or 0 if it is not among the most frequent."""
        indices = pc.index_in(tokens, value_set=self._tokens)
        return self._counts.take(indices).fill_null(0).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, and a table of each ``token`` with its count ``n``."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    *,
    context: int = 3,
    dimensions: int = 16,
    own_symbols: int = 3072,
    broadcast_tokens: int = 2**18,
    shard_tokens: int = 2**20,
) -> LanguageModel:
    """Count and train on every token in ``docs``, including those in duplicate rows.

    The ``own_symbols`` most frequent tokens get their own embedding. Counts are broadcast for at
    most ``broadcast_tokens`` tokens, and the rest are joined at scoring time. Each shard holds
    about ``shard_tokens`` tokens. With empty input, all shape buckets are equally likely.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token string, shape int, n long"
    )
    counts = stored(partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n")))
    shape_stats = counts.groupBy("shape").agg(F.sum("n"), F.count("*")).collect()
    shapes, totals, distinct_counts = np.array(shape_stats, np.int64).reshape(-1, 3).T
    masses = np.bincount(shapes, totals + distinct_counts, NUM_SHAPE_BUCKETS)
    lexicon = Lexicon(
        _collect_top_tokens(counts, broadcast_tokens), masses, own_symbols
    )

    network = LogBilinear(lexicon.masses, context, dimensions)
    num_shards = math.ceil(totals.sum() / shard_tokens)
    with scratch_scope():
        sharded_df = stored(_assign_shards(texts, lexicon, max(num_shards, 1)))
        for shard_ids in _schedule_rounds(num_shards):
            network.weights = _train_and_average_round(sharded_df, shard_ids, network)
    return LanguageModel(
        counts, int(totals.sum()), int(distinct_counts.sum()), lexicon, network
    )


def with_model_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the log10 probability of each full text as ``score``, along with its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``base_score``
    (the log10 probability under an add-one smoothed unigram model). A null or empty text is scored
    as a single end-of-text token.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )
    scored_df = map_batches(
        docs.select(document_key(), text_or_empty().alias("text")),
        partial(_score_batches, shared=broadcast_model),
        f"key {KEY_TYPE}, tokens long, known long, log_counts double, log_rest double, "
        "uncommon array<string>",
    )
    scored_df = stored(scored_df.dropDuplicates(["key"]))
    rare_tokens = scored_df.select("key", F.explode("uncommon").alias("token"))
    rare_counts = lookup(rare_tokens, model.counts, "token")
    rare_totals = rare_counts.groupBy("key").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_log_counts"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        log_counts = result["log_counts"] + F.zeroifnull(result["more_log_counts"])
        smoothed_total = model.total_tokens + model.distinct_tokens + 1
        return {
            "n_tokens": result["tokens"],
            "n_known": result["known"] + F.zeroifnull(result["more_known"]),
            "base_score": log_counts - result["tokens"] * math.log10(smoothed_total),
            "score": log_counts + result["log_rest"],
            "perplexity": F.pow(
                10, -(log_counts + result["log_rest"]) / result["tokens"]
            ),
        }

    return join_document_results(
        docs, scored_df.drop("uncommon").join(rare_totals, "key", "left"), build_columns
    )


def _collect_top_tokens(counts: DataFrame, max_tokens: int) -> pa.Table:
    """Collect the most frequent tokens that fit within the broadcast limits.

    The cutoff comes from a histogram, so no single task has to rank every token.
    """
    count_bin = F.floor(8 * F.log2("n")).alias("level")
    histogram = counts.groupBy(count_bin).agg(
        F.count("*"), F.sum(F.octet_length("token"))
    )
    min_bin = math.inf
    total_tokens = 0
    total_bytes = 0
    for bin_id, bin_tokens, bin_bytes in sorted(histogram.collect(), reverse=True):
        total_tokens = total_tokens + bin_tokens
        total_bytes = total_bytes + bin_bytes
        if total_tokens <= max_tokens and total_bytes <= MAX_BROADCAST_BYTES:
            min_bin = bin_id
    return counts.filter(count_bin >= min_bin).select("token", "n").toArrow()


def _assign_shards(texts: DataFrame, lexicon: Lexicon, num_shards: int) -> DataFrame:
    """Encode each row as ``symbols`` and assign it a ``shard`` and an in-shard sort key, ``lot``."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)
    hashed_df = texts.select(F.xxhash64("key").alias("lot"), "text")
    encoded_df = map_batches(
        hashed_df,
        partial(_encode_batches, shared=broadcast_lexicon),
        "lot long, symbols binary",
    )
    # Salt duplicate rows with a copy number so that they do not all hash to the same shard.
    duplicate_counts = encoded_df.groupBy("lot", "symbols").count()
    salted_df = duplicate_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    row_hash = F.xxhash64("lot", "copy")
    sharded_df = salted_df.select(
        F.pmod(row_hash, F.lit(num_shards)).alias("shard"),
        row_hash.alias("lot"),
        "symbols",
    )
    return sharded_df.sortWithinPartitions("shard")


def _schedule_rounds(num_shards: int) -> Iterator[range]:
    """Yield the shard ids of each round. The last round takes the remainder and is the largest."""
    start, size = 0, 1
    while start < num_shards:
        end = start + size if start + 2 * size <= num_shards else num_shards
        yield range(start, end)
        start, size = end, size * ROUND_GROWTH_FACTOR


def _train_and_average_round(
    sharded_df: DataFrame, shard_ids: range, network: LogBilinear
) -> np.ndarray:
    broadcast_network = sharded_df.sparkSession.sparkContext.broadcast(network)
    names = ["row", *[f"w{column}" for column in range(network.weights.shape[1])]]
    train = partial(_train_shards, shared=broadcast_network, names=names)
    num_partitions = min(len(shard_ids), shuffle_width(sharded_df.sparkSession))
    shard = F.col("shard")
    round_df = sharded_df.filter(shard.between(shard_ids[0], shard_ids[-1]))
    partitioned_df = round_df.repartitionById(
        num_partitions, (shard % num_partitions).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "lot")
    weights_df = map_batches(
        sorted_df, train, ", ".join(f"{name} long" for name in names)
    )
    means = [F.sum(name) / F.count("*") * WEIGHT_UNIT for name in names[1:]]
    table = weights_df.groupBy("row").agg(*means).toArrow().sort_by("row")
    broadcast_network.destroy()
    return (
        np.column_stack(table.columns[1:]).astype(np.float32)
        if len(table)
        else network.weights
    )


def _tokens(texts: pa.Array) -> EncodedWords:
    distinct, ids, counts = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    vocabulary = pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)])
    return EncodedWords(
        vocabulary, np.insert(ids, np.cumsum(counts), len(distinct)), counts + 1
    )


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's first two bytes and last byte, which indicate language and punctuation."""
    data, offsets = get_bytes_and_offsets(tokens)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    first, second, last = data[
        [first_idx, np.minimum(first_idx + 1, last_idx), last_idx],
    ].astype(np.uint64)
    return (
        ((first << 16 | second << 8 | last) * GOLDEN_RATIO_64 >> 40) % NUM_SHAPE_BUCKETS
    ).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 8 * CHUNK_BYTES):
        distinct, ids, _ = _tokens(chunk["text"])
        yield pa.record_batch(
            {
                "token": distinct,
                "shape": _hash_token_shapes(distinct),
                "n": np.bincount(ids),
            }
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.value
    symbol_type = np.min_scalar_type(len(lexicon.masses))
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        words = _tokens(chunk["text"])
        symbols = lexicon.symbols(words.distinct).astype(symbol_type)[words.ids]
        offsets = (sizes_to_offsets(words.counts) * symbols.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
        packed = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
        yield pa.record_batch({"lot": chunk["lot"], "symbols": packed})


def _train_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Train on each shard and yield its weights, independent of Arrow batch boundaries."""
    network = shared.value
    symbol_type = np.min_scalar_type(len(network.class_of))
    fragments = (
        (shard.as_py(), batch["symbols"].filter(pc.equal(batch["shard"], shard)))
        for batch in batches
        for shard in batch["shard"].unique()
    )
    for shard, shard_fragments in groupby(fragments, lambda fragment: fragment[0]):
        data, offsets = get_bytes_and_offsets(
            pa.concat_arrays([packed for _, packed in shard_fragments])
        )
        symbols = data.view(symbol_type).astype(np.int64)
        contexts = network.contexts(symbols, np.diff(offsets) // symbol_type.itemsize)
        weights, _ = network.trained([(contexts, symbols)], seed=shard)
        quantized = np.rint(weights / WEIGHT_UNIT).astype(np.int64)
        yield pa.record_batch([np.arange(len(quantized)), *quantized.T], names=names)


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score and the rare tokens whose counts still need to be joined."""
    lexicon, network = shared.value
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        words = _tokens(chunk["text"])
        symbols = lexicon.symbols(words.distinct)[words.ids]
        starts = sizes_to_offsets(words.counts)
        log_probs = network.log_probabilities(
            network.contexts(symbols, words.counts), symbols
        )
        log_prob_per_count = (
            log_probs / math.log(10) - np.log10(lexicon.masses)[symbols]
        )
        token_counts = lexicon.counts(words.distinct)
        rare_positions = np.flatnonzero((token_counts == 0)[words.ids])
        offsets = np.searchsorted(rare_positions, starts).astype(np.int32)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "tokens": words.counts,
                "known": words.counts - np.diff(offsets),
                "log_counts": np.add.reduceat(
                    np.log10(token_counts + 1)[words.ids], starts[:-1]
                ),
                "log_rest": np.add.reduceat(log_prob_per_count, starts[:-1]),
                "uncommon": pa.ListArray.from_arrays(
                    offsets, words.distinct.take(words.ids[rare_positions])
                ),
            }
        )
