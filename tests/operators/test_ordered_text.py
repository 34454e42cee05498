import random
from itertools import groupby

import pyarrow as pa
import pytest

from gravida.operators.ordered_text import concat_text_chunks, merge_text_chunks
from tests.support import normalize_rows, rows

SEPARATOR = "'\\ → "


@pytest.mark.parametrize("options", [{}, {"skip_repeats": True}, {"distinct": True}])
def test_chunked_concat_matches_str_join_with_ties_nulls_and_hot_group(spark, options):
    rng = random.Random(0)
    texts = [None, "", "a", "A", "é", "b" * 200]
    if "distinct" in options:
        texts = [*texts * 300, *map(str, range(2000))]
    records = [
        {
            "group": rng.choice([7, rng.choice([None, *range(300)])]),
            "time": rng.choice([None, *range(3000)]),
            "value": rng.choice(texts),
        }
        for _ in range(12_000)
    ]
    records.append({"group": -1, "time": 1, "value": None})
    expected = []
    for group in {record["group"] for record in records}:
        entries = sorted(
            (record["time"] is None, record["time"] or 0, record["value"])
            for record in records
            if record["group"] == group and record["value"] is not None
        )
        values = [value for *_, value in entries]
        values = (
            [value for value, _ in groupby(values)]
            if "skip_repeats" in options
            else values
        )
        values = list(dict.fromkeys(values)) if "distinct" in options else values
        expected += [(group, SEPARATOR.join(values), len(values))] if values else []

    # Force a shuffle; otherwise Spark evaluates the local relation row by row during planning.
    df = spark.createDataFrame(pa.Table.from_pylist(records)).repartition(4)
    chunks_df = concat_text_chunks(
        df, "value", SEPARATOR, order_by=["time"], group_by=["group"], **options
    )
    assert rows(merge_text_chunks(chunks_df, SEPARATOR, ["group"])) == normalize_rows(
        expected
    )
    chunk_sizes = [size for (size,) in rows(chunks_df.filter("`group` = 7"), "entries")]
    assert max(chunk_sizes) < sum(chunk_sizes) / 10
