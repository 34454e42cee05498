import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gravida.llm.bpe import Vocabulary, with_decoded_text
from gravida.sources.scratch import stored
from tests.llm.corpus import (
    to_arrow_table,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    write_data_folder,
)

BENCHMARK_ITEM = generate_text(100, 40)


@pytest.fixture
def benchmark():
    return pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})


def test_pipeline_applies_every_stage(spark, tmp_path, benchmark):
    footer = "\n".join(generate_text(n, 6) for n in (1, 2, 3))
    texts = {
        1: f"{generate_text(4, 80)}\n{footer}",
        2: f"{generate_text(5, 80)}\n{footer}",
        3: footer,
        4: "1234 5678",
        5: f"{generate_text(5, 80)} more",
        6: f"{generate_text(6, 80)} {BENCHMARK_ITEM}",
        7: generate_text(7, 80),
    }
    table = to_arrow_table(
        (doc_id, text, None if doc_id == 7 else "aa") for doc_id, text in texts.items()
    )
    encoded_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=table, benchmark=benchmark)
    )
    decoded_df = with_decoded_text(encoded_df, Vocabulary.from_file())
    expected = {1: texts[1], 2: generate_text(5, 80), 7: texts[7]}
    assert sorted(
        decoded_df.select("doc_id", "decoded", "n_chars", "lang").collect()
    ) == [(doc_id, text, len(text), "aa") for doc_id, text in expected.items()]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tmp_path, benchmark
):
    data_dir = write_data_folder(tmp_path, benchmark=benchmark)
    docs = make_documents_df(
        spark, [(*row, "aa") for row in make_edge_case_rows(generate_text(1, 60))]
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        row_counts.append(len(collect_results(result_df, "doc_id")))
    # The null-id row is a later duplicate of the paragraph, so line deduplication empties it.
    assert row_counts == [8, 14, 12, 15]
    assert (
        len(
            collect_results(
                corpus_pipeline.tokenize(spark, docs, data_dir), "token_ids"
            )
        )
        == 15
    )


def test_drops_near_duplicate_even_after_line_dedup_removes_shared_paragraphs(
    spark, tmp_path, benchmark
):
    paragraphs = [generate_text(n, 100) for n in range(4)]
    near_duplicate = [
        paragraphs[0],
        *[f"{paragraph} too" for paragraph in paragraphs[1:]],
    ]
    partial_overlap = [paragraphs[0], generate_text(9, 200)]
    texts = [
        "\n".join(lines) for lines in (paragraphs, near_duplicate, partial_overlap)
    ]
    table = to_arrow_table((doc_id, text, "aa") for doc_id, text in enumerate(texts))
    data_dir = write_data_folder(tmp_path, documents=table, benchmark=benchmark)
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == [0, 2]

    unrelated_docs = make_documents_df(
        spark, [(0, generate_text(20, 50)), (1, generate_text(21, 50))]
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(
        spark, unrelated_docs, data_dir
    )
    assert sorted(collect_results(deduplicated_df, "doc_id")) == [(0,), (1,)]


def test_stages_preserve_long_text_and_existing_decoded_column(
    spark, tmp_path, benchmark
):
    text = "\n".join(generate_text(n, 500) for n in range(200, 500))
    table = to_arrow_table([(1, text, "aa")])
    data_dir = write_data_folder(tmp_path, documents=table, benchmark=benchmark)
    docs = make_documents_df(spark, [(1, text, "aa")]).withColumn(
        "decoded", F.lit("mine")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
    assert collect_results(docs, "n_chars lossless decoded") == [
        (len(text), True, "mine")
    ]
    assert collect_results(
        with_decoded_text(docs, Vocabulary.from_file()), "decoded"
    ) == [(text,)]


def test_identify_language_raises_without_language_labels(spark):
    with pytest.raises(ValueError, match="to learn from"):
        corpus_pipeline.identify_language(
            spark, make_documents_df(spark, [(1, generate_text(1, 50))]), ""
        )


def test_handles_empty_input(spark, tmp_path, benchmark):
    data_dir = write_data_folder(
        tmp_path, documents=to_arrow_table([]), benchmark=benchmark
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
