"""Tests that shards are balanced by byte size and have contiguous slot numbers."""

import random

import pytest

from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import create_documents_df, prose

SCHEMA = "doc_id long, text string, lang string, source string"


def test_balances_shards_with_skewed_sources_and_duplicates(spark):
    rng = random.Random(0)
    texts = [prose(rng.randint(1, 40), seed) for seed in range(600)] + [
        "a heavy copy " * 10
    ] * 300
    texts += ["light"] * 9 + [None, "", "é😀"]
    lang_sources = [
        (rng.choice(["en", "de", None]), rng.choice(["hot"] * 5 + ["a", "b", None]))
        for _ in texts
    ]
    rows = [
        (doc_id, text, *lang_source)
        for doc_id, (text, lang_source) in enumerate(zip(texts, lang_sources))
    ]
    rows += [rows[0], (None, "no id", None, None)]
    sharded_pdf = assign_shards(
        create_documents_df(spark, rows, SCHEMA),
        7,
        keep=("doc_id", "text", "row", "size"),
    ).toPandas()

    assert list(sharded_pdf.columns) == [
        "doc_id",
        "text",
        "row",
        "size",
        "shard",
        "slot",
    ] and set(sharded_pdf.row) == {"row"}
    assert sorted(sharded_pdf.text, key=str) == sorted(
        (row[1] for row in rows), key=str
    )
    assert sharded_pdf["size"].tolist() == [
        len((text or "").encode()) + 1 for text in sharded_pdf.text
    ]
    shard_bytes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_bytes.index) == list(range(7))
        and (shard_bytes - shard_bytes.mean()).abs().max() <= sharded_pdf["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sharded_pdf[sharded_pdf.text == "light"].shard.nunique() == 1


def test_splits_widest_dimension_at_weighted_median(spark, tmp_path):
    # Rows with x == 0 hold as many bytes as the other three x values combined.
    rows = [
        (4 * x + y, f"{x}{y}".ljust(29 if x == 0 else 9), x, y)
        for x in range(4)
        for y in range(4)
    ]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, x int, y double"
    )
    write_shards(
        assign_shards(docs_df, target_bytes=60, dimensions=("x", "y"), keep=("x", "y")),
        f"{tmp_path}/shards",
    )
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert len(written_rows) == 16 and all(
        row.shard == 2 * (row.x > 0) + (row.y > 1) for row in written_rows
    )


@pytest.mark.parametrize("count", [0, 2])
def test_too_few_rows_leave_shards_empty(spark, count):
    rows = [(1, prose(200_000, 1), "en", "a"), (2, "short", "fr", "a")][:count]
    sharded_df = assign_shards(create_documents_df(spark, rows, SCHEMA), 3).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(sharded_df.collect()) == [(1, 1, 0), (2, 2, 0)][:count]
