"""Tests for SimHash fingerprints, the Hamming join and contamination detection against brute-force references."""

import random
from collections import Counter

import pytest

from ringwatch.llm import decontamination, documents
from ringwatch.llm.decontamination import (
    STRIDES,
    drop_contaminated,
    find_contamination,
    hamming_join,
    compute_window_fingerprints,
)
from ringwatch.runtime import scratch
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    sort_rows,
    get_executed_plan,
    generate_text,
    has_python_nodes,
    build_shingles,
    collect_sorted_tuples,
    with_extra_columns,
    tokenize_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def benchmark(spark, rows):
    return with_extra_columns(
        create_local_df(spark, rows, "item_id long, text string"), "item", "words"
    )


def brute_force_max_similarities(docs, items):
    """Return the maximum window similarity for each (doc_id, item_id) pair that shares a shingle."""
    item_shingles = {
        item_id: build_shingles(tokenize_words(text)) for item_id, text in items
    }
    shingle_counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )
    max_similarities = {}
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        for item_id, item in items:
            if item_shingles[item_id] & build_shingles(tokens):
                windows = [
                    build_shingles(tokens[start : start + len(tokenize_words(item))])
                    for start in range(len(tokens))
                ]
                max_overlap = max(
                    sum(
                        1 / shingle_counts[shingle]
                        for shingle in window & item_shingles[item_id]
                    )
                    for window in windows
                )
                max_similarities[doc_id, item_id] = round(
                    max_overlap
                    / sum(
                        1 / shingle_counts[shingle]
                        for shingle in item_shingles[item_id]
                    ),
                    9,
                )
    return max_similarities


@pytest.fixture
def plans(monkeypatch):
    """Capture the executed plan of each intermediate table written during the test."""
    captured_plans = []
    original_write = scratch.write_observed

    def write_spy(df, *args, **kwargs):
        captured_plans.append(get_executed_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "write_observed", write_spy)
    return captured_plans


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(1)
    word_hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)] + [-1] * 63
    fingerprints_df = compute_window_fingerprints(
        create_local_df(spark, [(word_hashes,)], "words array<long>"),
        list(STRIDES),
        stride=5,
    )
    expected = [
        (
            start,
            length,
            to_signed_int64(
                sum(
                    (2 * sum(w >> bit & 1 for w in window) > length) << bit
                    for bit in range(64)
                )
            ),
        )
        for start in range(0, len(word_hashes), 5)
        for length in STRIDES
        if len(window := word_hashes[start : start + length]) == length
    ]
    assert (
        collect_sorted_tuples(fingerprints_df, "start", "length", "simhash") == expected
    )
    assert not has_python_nodes(fingerprints_df)


@pytest.mark.parametrize("radius", [0, 1, 3, 7])
def test_hamming_join_finds_all_fingerprints_within_radius(either, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in range(11)
        for _ in range(30)
    ]
    probes = {rng.choice(targets) ^ mask for mask in flip_masks}
    matches_df = hamming_join(
        create_local_df(
            either,
            [(length, to_signed_int64(p)) for p in probes for length in (5, 7)],
            "length int, simhash long",
        ),
        create_local_df(
            either,
            [(5, to_signed_int64(target)) for target in targets],
            "length int, target long",
        ),
        radius,
    )
    expected = {
        (5, to_signed_int64(p), to_signed_int64(t))
        for p in probes
        for t in targets
        if (p ^ t).bit_count() <= radius
    }
    assert (
        set(collect_sorted_tuples(matches_df, "length", "simhash", "target"))
        == expected
    )


def test_corpus_is_scanned_once_when_no_table_is_small(cramped, plans, tmp_path):
    item = generate_text(15, "item")
    make_corpus_df(
        cramped, [(1, f"{generate_text(9, 1)} {item}"), (2, generate_text(40, 2))]
    ).write.parquet(f"{tmp_path}/documents")
    contamination_df = find_contamination(
        cramped.read.parquet(f"{tmp_path}/documents"), benchmark(cramped, [(7, item)])
    )
    assert (
        "".join([*plans, get_executed_plan(contamination_df)]).count(
            "ReadSchema: struct<doc_id:bigint,text:string>"
        )
        == 1
    )
    assert collect_sorted_tuples(contamination_df) == [(1, 7, 1.0, 9)]


def test_oversized_index_is_broadcast_in_chunks(cramped, plans, monkeypatch):
    monkeypatch.setattr(documents, "_MIN_PART_BYTES", 4000)
    rng = random.Random(0)
    targets = [rng.getrandbits(64) for _ in range(100)]
    probes = [
        target ^ sum(1 << bit for bit in rng.sample(range(64), i % 10))
        for i, target in enumerate(targets)
    ]
    matches_df = hamming_join(
        create_local_df(
            cramped,
            [(5, to_signed_int64(probe)) for probe in probes],
            "length int, simhash long",
        ),
        create_local_df(
            cramped,
            [(5, to_signed_int64(t)) for t in targets + targets[:1] * 500],
            "length int, target long",
        ),
        radius=7,
    )
    expected = {
        (to_signed_int64(p), to_signed_int64(t))
        for p in probes
        for t in targets
        if (p ^ t).bit_count() <= 7
    }
    assert set(collect_sorted_tuples(matches_df, "simhash", "target")) == expected
    broadcast_plans = [plan for plan in plans if "BroadcastHashJoin" in plan]
    assert len(broadcast_plans) >= 3 and not any(
        "hashpartitioning" in plan for plan in broadcast_plans
    )


def test_finds_all_verbatim_items_and_most_edited_items(spark):
    boilerplate = generate_text(8, "instruction")
    items = [(n, generate_text(n, n)) for n in [*range(5, 75), 150, 400]]
    items += [(500 + n, f"{boilerplate} {generate_text(20, -n)}") for n in range(4)]
    verbatim_docs = [
        (
            i,
            f"{generate_text(i % 17, ('a', i))} {text.upper()}! {generate_text(i % 5, ('b', i))}",
        )
        for i, text in items
    ]
    edited_docs = [
        (
            1000 + i,
            f"{generate_text(i % 13, ('c', i))} {replace_random_words(text, 1, i)} {generate_text(9, ('d', i))}",
        )
        for i, text in items
    ]
    clean_docs = [
        (2000, f"{boilerplate} {generate_text(50, 'e')}"),
        (2001, " ".join(sorted(items[40][1].split()))),
    ]
    docs = verbatim_docs + edited_docs + clean_docs
    expected = {
        pair: score
        for pair, score in brute_force_max_similarities(docs, items).items()
        if score >= 0.8
    }
    actual = {
        (row[0], row[1]): row[2:]
        for row in collect_sorted_tuples(
            find_contamination(make_corpus_df(spark, docs), benchmark(spark, items))
        )
    }
    assert all(actual[i, i] == (1.0, i % 17) for i, _ in items)
    assert all(
        0.8 <= similarity <= expected[pair] for pair, (similarity, _) in actual.items()
    )
    assert len(actual) - len(items) >= 0.9 * (len(expected) - len(items)) > 30


def test_radius_search_finds_copies_with_every_item_length_window_edited(
    spark, monkeypatch
):
    original_anchors = decontamination._anchors
    monkeypatch.setattr(
        decontamination, "_anchors", lambda *args: original_anchors(*args).limit(0)
    )
    # The benchmark items and their edited copies are synthetic.
    items = [(i, generate_text(40 + i % 20, i)) for i in range(100)]
    docs = []
    for i, text in items:
        tokens = text.split()
        tokens[len(tokens) // 2] = "edit"
        docs.append(
            (
                i,
                " ".join(
                    [
                        generate_text(i % 11, ("a", i)),
                        *tokens,
                        generate_text(9, ("b", i)),
                    ]
                ),
            )
        )
    input_dfs = make_corpus_df(spark, docs), benchmark(spark, items)
    matches = collect_sorted_tuples(find_contamination(*input_dfs), "doc_id", "item_id")
    assert len(matches) >= 90 and all(doc_id == item_id for doc_id, item_id in matches)
    assert find_contamination(*input_dfs, radius=0).count() < 30


def test_short_items_are_indexed_by_all_windows_not_only_anchors(spark, monkeypatch):
    original_anchors = decontamination._anchors
    monkeypatch.setattr(
        decontamination, "_anchors", lambda *args: original_anchors(*args).limit(0)
    )
    items = [(n, generate_text(n, n)) for n in range(5, 15)]
    docs = [
        (n, f"{generate_text(n, ('a', n))} {text} {generate_text(3, ('b', n))}")
        for n, text in items
    ]
    contamination_df = find_contamination(
        make_corpus_df(spark, docs), benchmark(spark, items)
    )
    assert collect_sorted_tuples(contamination_df) == sort_rows(
        (n, n, 1.0, n) for n, _ in items
    )


def test_frequent_word_does_not_make_unrelated_short_windows_candidates(
    spark, monkeypatch
):
    candidate_ids = []
    original_best_windows = decontamination._best_windows

    def best_windows_spy(hits_df, *args):
        candidate_ids.extend(collect_sorted_tuples(hits_df, "doc_id"))
        return original_best_windows(hits_df, *args)

    monkeypatch.setattr(decontamination, "_best_windows", best_windows_spy)
    item = "the more the merrier the"
    docs = [
        (0, item),
        *((i, f"the the the {generate_text(2, i)}") for i in range(1, 100)),
    ]
    assert collect_sorted_tuples(
        find_contamination(make_corpus_df(spark, docs), benchmark(spark, [(7, item)]))
    ) == [(0, 7, 1.0, 0)]
    assert candidate_ids == [(0,)]


def test_finds_all_edited_or_truncated_copies_meeting_threshold(spark):
    # The benchmark items and their edited copies are synthetic.
    items, copies = [(n, generate_text(n, n)) for n in (15, 24, 29, 33, 36, 47, 59)], []
    for n, text in items:
        tokens = text.split()
        for split_index in range(0, n, 2):
            head = tokens[:split_index]
            tail = tokens[split_index:]
            copies += [
                [*head, "edit", *tail[1:]],
                head + tail[1:],
                [*head, "edit", *tail],
                head,
                tail,
            ]
    docs = [
        (
            i,
            " ".join(
                [generate_text(i % 67, ("a", i)), *copy, generate_text(i % 7, ("b", i))]
            ),
        )
        for i, copy in enumerate(copies)
    ]
    expected = [
        (*pair, score)
        for pair, score in brute_force_max_similarities(docs, items).items()
        if score >= 0.8
    ]
    input_dfs = make_corpus_df(spark, docs), benchmark(spark, items)
    assert 200 < len(expected) < len(docs)
    assert collect_sorted_tuples(
        find_contamination(*input_dfs), "doc_id", "item_id", "similarity"
    ) == sort_rows(expected)
    assert drop_contaminated(*input_dfs).count() == len(docs) - len(expected)


@pytest.mark.parametrize("threshold, width", [(0.8, 5), (0.3, 8), (0.5, 4), (1.0, 2)])
def test_reports_earliest_best_window_with_repeated_and_shared_shingles(
    either, threshold, width
):
    rng = random.Random(width)
    items = [rng.choices("abc", k=rng.randint(width, 30)) for _ in range(12)]
    docs = [
        rng.choices("abc", k=i) + rng.choice(items)[i % 4 :] * (1 + i % 3)
        for i in range(60)
    ]
    shingle_counts = Counter(
        shingle
        for item in set(map(tuple, items))
        for shingle in build_shingles(item, width)
    )
    expected = []
    for item_id, item in enumerate(items):
        weights = {
            shingle: 1 / shingle_counts[shingle]
            for shingle in build_shingles(item, width)
        }
        for doc_id, doc in enumerate(docs):
            windows = [
                build_shingles(doc[start : start + len(item)], width)
                for start in range(len(doc))
            ]
            scores = [
                round(sum(weights.get(s, 0) for s in window) / sum(weights.values()), 9)
                for window in windows
            ]
            if max(scores) >= threshold:
                expected.append(
                    (doc_id, item_id, max(scores), scores.index(max(scores)))
                )
    input_dfs = make_corpus_df(either, enumerate(map(" ".join, docs))), benchmark(
        either, enumerate(map(" ".join, items))
    )
    assert (
        collect_sorted_tuples(find_contamination(*input_dfs, threshold, width))
        == sort_rows(expected)
        != []
    )


def test_finds_long_item_with_both_ends_trimmed_or_rewritten(spark):
    # The benchmark items and their edited copies are synthetic.
    items = [(n, generate_text(n, n)) for n in (150, 200, 300, 400, 1000)]
    trimmed_docs = [
        (n, " ".join(text.split()[n // 10 - 2 : 2 - n // 10])) for n, text in items
    ]
    docs = trimmed_docs + [
        (
            -n,
            f"{generate_text(n // 5, ('a', n))} {text} {generate_text(n // 5, ('b', n))}",
        )
        for n, text in trimmed_docs
    ]
    expected = [
        (*pair, score)
        for pair, score in brute_force_max_similarities(docs, items).items()
        if score >= 0.8
    ]
    contamination_df = find_contamination(
        make_corpus_df(spark, docs), benchmark(spark, items)
    )
    assert len(expected) == len(docs)
    assert collect_sorted_tuples(
        contamination_df, "doc_id", "item_id", "similarity"
    ) == sort_rows(expected)


def test_handles_edge_case_rows(either):
    item = generate_text(15, "item")
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "ba ce")]
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, f"{generate_text(40_000, 'long')} {item}"),
        (3, f"{item} " * 50),
    ]
    clean_rows = [
        (1, "same id"),
        (None, "no id"),
        (4, None),
        (5, ""),
        (6, "ba ce"),
        (6, "ba ce"),
    ]
    docs_df = make_corpus_df(
        either, contaminated_rows + clean_rows, "words", "item", "id_hash", "similarity"
    )
    match_offsets = [(1, 0), (None, 0), (2, 40_000), (3, 0)]
    expected = [
        (doc_id, item_id, 1.0, offset)
        for doc_id, offset in match_offsets
        for item_id in (1, None)
    ]
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark(either, items))
    ) == sort_rows(expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark(either, items))
    assert collect_sorted_tuples(decontaminated_df) == sort_rows(
        (*row, *["mine"] * 4) for row in clean_rows
    )


def test_handles_empty_input(spark):
    rows = [(1, generate_text(6, 1))]
    assert (
        find_contamination(make_corpus_df(spark, []), benchmark(spark, rows)).count()
        == 0
    )
    assert (
        collect_sorted_tuples(
            drop_contaminated(make_corpus_df(spark, rows), benchmark(spark, []))
        )
        == rows
    )
