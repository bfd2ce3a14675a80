"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from martwright.llm import plain_sql, queries
from martwright.llm.pii_patterns import BASE_KINDS, find_base_spans
from tests.comparing import assert_rows, assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, generate_words


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_main_text_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, page_html in table(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search(r"(?s)<article>(.*)</article>", page_html)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_text(spark, sample_dir), expected)


def test_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plain_sql.SIMILAR_DOCUMENT_COMPONENTS)
    assert_same_rows(queries.similar_document_components(spark, sample_dir), expected)


def test_token_digests_and_counts_match_reference_tokenizer(spark, sample_dir, library):
    docs = table(sample_dir, "documents", "doc_id", "text")
    rows = [
        (doc_id, text.encode(), np.array(library.encode(text).ids, "<u4"))
        for doc_id, text in docs
    ]
    expected_digests = [
        (doc_id, len(token_ids), sha256(token_ids.tobytes()), sha256(text))
        for doc_id, text, token_ids in rows
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), expected_digests)
    expected_counts = [
        (doc_id, len(text), len(token_ids), len(token_ids) > 1024)
        for doc_id, text, token_ids in rows
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected_counts)


def test_pii_counts_and_digests_match_base_spans(spark, sample_dir):
    actual_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in table(sample_dir, "documents", "doc_id", "text"):
        spans = [f"{kind}:{start}:{end}" for kind, start, end in find_base_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in BASE_KINDS]
        assert actual_by_id[doc_id][1:6] == (*counts, sha256(",".join(spans).encode()))
        assert set(spans) <= set(actual_by_id[doc_id].spans.split(","))


def test_flags_verbatim_benchmark_items_with_few_extra_matches(spark, sample_dir):
    items = [text for (text,) in table(sample_dir, "benchmark", "text")]
    docs = table(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(verbatim_ids)
    )


def test_assigns_all_documents_to_16_balanced_shards(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir).toArrow()
    docs = [
        (doc_id, text.encode())
        for doc_id, text in table(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in docs
    ]
    assert_rows(assignments.drop_columns(["shard", "slot"]), expected)
    shard_sizes = np.bincount(assignments["shard"], assignments["size"])
    assert (
        len(shard_sizes) == 16
        and np.abs(shard_sizes / shard_sizes.mean() - 1).max() < 0.1
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    # The corrupted texts and email address are synthetic.
    item = prose(30, 1)
    good_docs = {seed: prose(150, seed) for seed in range(100, 160)} | {
        160: None,
        161: "",
        162: "al",
    }
    bad_docs = {
        seed: " ".join(f"{word.upper()}$$$" for word in generate_words(150, seed))
        for seed in range(200, 230)
    }
    long_text = prose(30_000, 2)
    pii_template = prose(150, 3) + " {}"
    dropped_rows = [
        (300, good_docs[100]),
        (301, good_docs[101] + " more"),
        (102, good_docs[102]),
        (302, f"{prose(150, 4)} {item}"),
    ]
    rows = [
        *good_docs.items(),
        *bad_docs.items(),
        *dropped_rows,
        (None, long_text),
        (303, pii_template.format("jo@example.org")),
    ]
    doc_ids, texts = zip(*rows)
    null_columns = {
        name: pa.nulls(len(rows), dtype)
        for name, dtype in [("lang", pa.string()), ("n_chars", pa.int64())]
    }
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        **null_columns,
        **{name: [name] * len(rows) for name in CONFLICTING_COLUMNS},
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = {
        "doc_id": [*good_docs, *bad_docs],
        "quality": [1] * len(good_docs) + [0] * len(bad_docs),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    expected = []
    for doc_id, text in [
        *good_docs.items(),
        (None, long_text),
        (303, pii_template.format("[EMAIL]")),
    ]:
        tokens = library.encode(text or "").ids
        n_chars = None if text is None else len(text)
        expected.append(
            (
                doc_id,
                text,
                None,
                n_chars,
                *CONFLICTING_COLUMNS,
                tokens,
                len(tokens),
                True,
            )
        )
    assert sorted(
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path))), key=str
    ) == sorted(expected, key=str)


def test_every_stage_handles_empty_input(spark, sample_dir):
    empty_df = queries.read_table(spark, sample_dir, "documents").limit(0)
    result_dfs = [
        stage(spark, empty_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.isEmpty() for df in result_dfs) and all(
        df.dtypes == empty_df.dtypes for df in result_dfs[:-1]
    )
