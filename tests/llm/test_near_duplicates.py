"""Tests for the LSH Forest similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringwatch.llm.lsh_forest import LSHForestConfig, LSHForestIndex
from ringwatch.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.brute_force import all_links
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    words,
)


def make_duplicate_corpus():
    """Build rows with near duplicates, exact duplicates, a chain of edits, and unrelated texts that share a passage."""
    edit_chain = [generate_text(120, "chain")]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    near_duplicates = [
        replace_random_words(generate_text(150, "crowd"), i % 4, i) for i in range(28)
    ]
    unrelated_texts = [
        f"{generate_text(25, i)} {generate_text(40, 'passage')}" for i in range(20)
    ]
    texts = [
        *edit_chain,
        *near_duplicates,
        *unrelated_texts,
        *[near_duplicates[1]] * 25,
    ]
    return [(i * 37 % 101 - 20, text) for i, text in enumerate(texts)]


def get_cluster_ids(rows, links):
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for pair in links:
        low, high = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = {
            doc_id: low if cluster_id == high else cluster_id
            for doc_id, cluster_id in cluster_ids.items()
        }
    return cluster_ids


def test_clusters_and_link_counts_match_brute_force(either):
    rows = make_duplicate_corpus()
    links = all_links(rows)
    cluster_ids = get_cluster_ids(rows, links)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    expected = sorted(
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in cluster_ids.items()
    )
    assert (
        collect_sorted_tuples(cluster_near_duplicates(make_corpus_df(either, rows)))
        == expected
    )


def test_deduplication_keeps_one_document_per_cluster_including_outlier_clusters(
    either,
):
    near_duplicates = [
        replace_random_words(generate_text(150, "crowd"), 1, i) for i in range(40)
    ]
    # Each outlier is similar enough to share LSH subtrees with the main cluster, but has few links beyond its own near duplicate.
    outliers = [
        replace_random_words(near_duplicates[i], 3 + i % 2, -i) for i in range(1, 15)
    ]
    texts = [*near_duplicates, *outliers, *[f"{text} twin" for text in outliers]]
    rows = [*make_duplicate_corpus(), *enumerate(texts, 1000)]
    expected = sorted(
        {
            (cluster_id,)
            for cluster_id in get_cluster_ids(rows, all_links(rows)).values()
        }
    )
    assert (
        collect_sorted_tuples(
            drop_near_duplicates(make_corpus_df(either, rows)), "doc_id"
        )
        == expected
    )


def test_deduplicating_large_cluster_does_not_materialize_all_pairs(cramped, written):
    rows = [(i, f"{generate_text(400, 'family')} ending{i}") for i in range(600)]
    assert collect_sorted_tuples(
        drop_near_duplicates(make_corpus_df(cramped, rows)), "doc_id"
    ) == [(0,)]
    assert max(written) < 10 * len(rows)


def test_returns_each_pair_once_with_exact_similarity_at_custom_threshold(cramped):
    rows = list(
        {text: (doc_id, text) for doc_id, text in make_duplicate_corpus()}.values()
    )
    expected = [(*pair, score) for pair, score in all_links(rows, 0.5).items()]
    pairs_df = find_similar_pairs(
        make_corpus_df(cramped, [*rows, (500, rows[0][1])]),
        LSHForestConfig(threshold=0.5),
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        [*expected, (rows[0][0], 500, 1.0)]
    )


@pytest.mark.parametrize("recall", [0.6, 0.9, 0.995])
def test_prefixes_are_shortened_until_target_recall_is_met(recall):
    texts = [
        " ".join(words(104, pair_id)[:length])
        for pair_id in range(1500)
        for length in (104, 84)
    ]
    config = LSHForestConfig(recall=recall, trees=8)
    index = LSHForestIndex(config, pa.array(texts), np.zeros(len(texts), int))
    text_ids = np.arange(len(texts))
    candidates = [
        index.candidates(text_id, np.delete(text_ids, text_id))[0]
        for text_id in text_ids
    ]
    verified_scores = [
        index.verify(text_id, candidate_ids)[1].tolist()
        for text_id, candidate_ids in enumerate(candidates)
        if len(candidate_ids)
    ]
    assert all(scores == [0.8] for scores in verified_scores)
    assert len(verified_scores) / len(texts) == pytest.approx(
        config.recall_at(config.shortest_prefix, 0.8), abs=0.03
    )
    assert (
        config.recall_at(config.shortest_prefix + 1, 0.8)
        < recall
        <= config.recall_at(config.shortest_prefix, 0.8)
    )


def test_similarities_from_diffs_match_full_shingle_set_similarities():
    base_text = generate_text(60, "base")
    groups = [
        [replace_random_words(base_text, i % 6, i) for i in range(15)],
        [base_text, base_text],
        [base_text],
        [generate_text(9, 1), generate_text(9, 2), base_text[:90]],
    ]
    texts = [text for members in groups for text in members]
    group_ids = np.repeat([3, 4, 8, 9], list(map(len, groups)))
    index = LSHForestIndex(LSHForestConfig(threshold=0.3), pa.array(texts), group_ids)
    actual = {
        (text_id, other_id): similarity
        for text_id in range(len(texts))
        for other_id, similarity in zip(
            *index.verify(text_id, np.flatnonzero(group_ids == group_ids[text_id]))
        )
        if text_id < other_id
    }
    links = all_links(list(enumerate(texts)), 0.3)
    assert actual == {
        (low, high): score
        for (low, high), score in links.items()
        if group_ids[low] == group_ids[high]
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, "long")
    retained_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "Two words"),
        (7, "?!"),
        (9, "!?"),
        (10, long_text),
        (13, "zz"),
    ]
    retained_rows += [
        (12, long_text[:100_000] + generate_text(50_000, "end")),
        (None, "two words"),
        (None, "two words"),
    ]
    dropped_rows = [
        (6, "two, WORDS."),
        (8, "?!"),
        (11, replace_random_words(long_text, 500, 1)),
        (5, "Two words"),
        (13, "aa"),
        (13, None),
    ]
    docs_df = make_corpus_df(
        spark, retained_rows + dropped_rows, "class_id", "size", "row", "count"
    )
    cluster_ids = {5: 5, 6: 5, 7: 7, 8: 7, 10: 10, 11: 10}
    assert collect_sorted_tuples(cluster_near_duplicates(docs_df)) == [
        (i, cluster_ids.get(i, i), int(i in cluster_ids)) for i in range(1, 14)
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == sort_rows(
        (*row, *["mine"] * 4) for row in retained_rows
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(threshold=0.1, trees=4)
