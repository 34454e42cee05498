import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gravida.llm.language_model import (
    END_TOKEN,
    train_language_model,
    with_model_scores,
)
from gravida.llm.log_bilinear import LogBilinear
from gravida.llm.queries import language_model_scores
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_score(text, counts):
    """Return the token count, in-vocabulary token count and add-one smoothed unigram score."""
    text_tokens = tokens(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in text_tokens)
    return (
        len(text_tokens),
        sum(token in counts for token in text_tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_training_learns_next_symbol_and_probabilities_sum_to_one():
    network = LogBilinear(np.linspace(2, 1, 60), context=2, dimensions=16)
    symbols = np.tile(np.arange(60), 500)
    contexts = network.contexts(symbols, np.array([len(symbols)]))
    before = network.log_probabilities(contexts, symbols).mean()
    network.weights, n_examples = network.trained([(contexts, symbols)], seed=0)
    after = network.log_probabilities(contexts, symbols).mean()
    assert n_examples == len(symbols) and before < -4 and after > -1
    for context in contexts[:5]:
        log_probs = network.log_probabilities(np.tile(context, (60, 1)), np.arange(60))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    network = LogBilinear(np.ones(9), context=3, dimensions=4)
    batch_contexts = network.contexts(np.array([1, 2, 3, 4, 5]), np.array([3, 2]))
    assert (
        batch_contexts[3:].tolist()
        == network.contexts(np.array([4, 5]), np.array([2])).tolist()
    )


def test_exact_counts_word_order_and_edge_case_rows(spark, without_broadcasts):
    sentence = [f"w{n}" for n in range(30)]
    train_rows = [
        (n, f"{' '.join(sentence * 5)} {generate_text(n, 20)}") for n in range(300)
    ]
    train_rows += make_edge_case_rows("Ba DE")
    model = train_language_model(
        make_documents_df(spark, train_rows), own_symbols=40, broadcast_tokens=60
    )
    ordered = " ".join(sentence)
    shuffled = " ".join(random.Random(0).sample(sentence, 30))
    rows = [
        (1, ordered),
        (2, shuffled),
        (3, generate_text(999, 50_000)),
        *make_edge_case_rows("BA Unseen\xa0word É é"),
    ]

    scored_df = with_model_scores(make_documents_df(spark, rows), model)
    actual = collect_results(scored_df, "text score n_tokens n_known base_score")
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(actual) == len(rows) and all(
        row[2:] == reference_score(row[0], counts) for row in actual
    )
    scores = {text: score for text, score, *_ in actual}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[ordered] > scores[shuffled] / 2


def test_handles_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    scored_df = with_model_scores(make_documents_df(spark, [(1, "a b")]), model)
    assert collect_results(scored_df, "n_tokens n_known base_score") == [(3, 0, 0.0)]
    assert with_model_scores(make_documents_df(spark, []), model).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id text"))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for n in texts.keys() - held_out_ids for token in tokens(texts[n])
    )
    rows = language_model_scores(spark, sample).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in held_out_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_score(
            texts[row.doc_id], counts
        )
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )


def test_scores_are_independent_of_partitioning(spark, sample):
    def compute_scores(partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions % 5)
        docs = session.read.parquet(f"{sample}/documents.parquet")
        docs = docs.union(docs.filter("doc_id % 9 = 0")).repartition(partitions)
        model = train_language_model(docs, shard_tokens=50_000)
        return dict(
            with_model_scores(docs.coalesce(2), model)
            .select("doc_id", "score")
            .collect()
        )

    single_partition_scores = compute_scores(1)
    for partitions in (4, 64):
        assert compute_scores(partitions) == pytest.approx(
            single_partition_scores, rel=1e-6
        )


def test_score_matches_per_token_softmax_reference(spark):
    train_rows = [(n, generate_text(n, 60)) for n in range(100)]
    model = train_language_model(
        make_documents_df(spark, train_rows), own_symbols=30, broadcast_tokens=90
    )
    counts = Counter(
        token for _, text in train_rows for token in [*text.split(), END_TOKEN]
    )
    lexicon = model.lexicon
    classes = model.network.class_of
    split_points = np.cumsum([len(classes), classes.max() + 1, len(classes) + 1])
    target_vectors, class_vectors, input_vectors, projection = np.split(
        model.network.weights.astype(float), split_points
    )

    def compute_expected_score(text):
        total, context = 0.0, [len(classes)] * 3
        for token in [*text.split(), END_TOKEN]:
            (symbol,) = lexicon.symbols(pa.array([token]))
            predicted = np.append((input_vectors[context].ravel() @ projection)[:-1], 1)
            class_exps = np.exp(class_vectors @ predicted)
            symbol_exps = np.exp(target_vectors @ predicted)
            total += math.log10(class_exps[classes[symbol]] / class_exps.sum())
            total += math.log10(
                symbol_exps[symbol] / symbol_exps[classes == classes[symbol]].sum()
            )
            total += math.log10((counts[token] + 1) / lexicon.masses[symbol])
            context = [symbol, *context[:-1]]
        return total

    texts = ["", "never seen words", train_rows[0][1], generate_text(999, 500)]
    scored_df = with_model_scores(make_documents_df(spark, enumerate(texts)), model)
    expected = {text: compute_expected_score(text) for text in texts}
    assert dict(collect_results(scored_df, "text score")) == pytest.approx(
        expected, rel=1e-5
    )
