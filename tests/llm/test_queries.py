"""Tests for the predefined corpus queries on the sample datasets."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from ringwatch.llm import queries, queries_sql
from tests.comparison import assert_tables_equal
from tests.llm.brute_force import (
    all_links,
    find_pii_seed_spans,
    find_repeated_spans,
    get_tokenizer_path,
    make_reference_token_counter,
)
from tests.llm.corpora import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def read_column_by_key(folder, table, name, key_column="doc_id"):
    return dict(
        sorted(
            zip(
                *pq.read_table(f"{folder}/{table}.parquet", columns=[key_column, name])
                .to_pydict()
                .values()
            )
        )
    )


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_key(folder, "documents", "text")


@pytest.mark.parametrize(
    "name, table", [("nearest_embeddings", "embeddings"), ("url_verdicts", "pages")]
)
def test_query_matches_duckdb_reference(spark, folder, name, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, folder), expected)


def test_source_mixture(spark, folder, texts):
    mixture_pdf = queries.source_mixture(spark, folder).toPandas()
    source_stats = mixture_pdf.groupby("source").weight.agg(["size", "first"])
    assert sorted(mixture_pdf.doc_id[mixture_pdf.epoch == 0]) == list(texts)
    assert (
        source_stats["size"] - source_stats["first"] * len(mixture_pdf)
    ).abs().max() < 8


def test_benchmark_leaks(spark, folder, texts):
    items = read_column_by_key(folder, "benchmark", "text", "item_id")
    verbatim_matches = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, folder).where("similarity = 1"),
            "doc_id",
            "item_id",
        )
        == verbatim_matches
        != []
    )


def test_document_languages(spark, folder):
    labels = read_column_by_key(folder, "documents", "lang")
    rows = queries.document_languages(spark, folder).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_near_duplicates(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    links = all_links(read_column_by_key(folder, "documents", "text").items())
    rows_by_doc_id = {
        row.doc_id: row for row in queries.near_duplicates(spark, folder).collect()
    }
    assert all(
        rows_by_doc_id[left].class_id == rows_by_doc_id[right].class_id
        for left, right in links
    )
    assert sum(row.n_links for row in rows_by_doc_id.values()) == 2 * len(links) > 0


def test_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in find_repeated_spans(
            texts.items(), 100
        ).items()
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == expected


def test_personal_data_spans(spark, folder, texts):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        seed_spans = find_pii_seed_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seed_spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )


def test_token_counts(spark, folder, texts):
    reference_count = make_reference_token_counter(
        get_tokenizer_path(queries.TOKENIZER_FILE)
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens := reference_count(text), n_tokens > 1024)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, folder)) == expected


def test_toxicity_scores(spark, sample_data):
    """Only the largest sample has enough toxic labels to cover the vocabulary of all four languages."""
    folder = str(sample_data / "sf0.1")
    labels = read_column_by_key(folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sorted(row.doc_id for row in rows) == list(
        read_column_by_key(folder, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.9
    )
