"""End-to-end pipeline tests on a corpus with one injected case per stage. The toxic term and email address are synthetic."""

import pytest

import corpus_pipeline
from ringwatch.llm.decontamination import hamming_join
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_extra_columns,
)
from tests.test_recovery import losing_executors

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ("toxicity", "class_id", "words", "spans", "id_hash", "row")


def write_tables(spark, folder, texts, labels=(), items=()):
    rows = [
        (doc_id, text, None, [None, "web", "web"][i % 3], None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    with_extra_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), *EXTRA_COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_local_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_all_stages_and_preserves_clean_rows_despite_executor_loss(
    spark, tmp_path
):
    item = generate_text(15, "item")
    clean_rows = [(i, generate_text(100, i)) for i in range(100)]
    clean_rows += [
        (100, None),
        (101, ""),
        (102, generate_text(50_000, "long")),
        (None, "no id"),
        (None, "no id"),
    ]
    toxic_rows = [
        (i, f"{generate_text(i % 50, i)} blatherkin {generate_text(40, -i)}")
        for i in range(200, 230)
    ]
    duplicate_rows = [
        (300, clean_rows[1][1]),
        (301, replace_random_words(clean_rows[2][1], 1, 0)),
        clean_rows[3],
    ]
    contaminated_and_pii_rows = [
        (400, f"{generate_text(50, 400)} {item}"),
        (500, "write to someone@example.com"),
    ]
    labels = [(i, int(i >= 200)) for i in (*range(90), *range(200, 220))]
    folder = write_tables(
        spark,
        tmp_path,
        clean_rows + toxic_rows + duplicate_rows + contaminated_and_pii_rows,
        labels,
        [(1, item)],
    )
    with losing_executors(spark, first_pause=2):
        mixture_df = corpus_pipeline.run(spark, folder).filter(
            "epoch = 0 AND slot IS NOT NULL"
        )
    expected = [
        (i, text, None if text is None else len(text))
        for i, text in [*clean_rows, (500, "write to [EMAIL]")]
    ]
    assert collect_sorted_tuples(mixture_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert set(collect_sorted_tuples(mixture_df, *EXTRA_COLUMNS)) == {
        ("mine",) * len(EXTRA_COLUMNS)
    }


def test_decontamination_searches_item_length_windows_within_radius(
    spark, tmp_path, monkeypatch
):
    join_calls = []

    def hamming_join_spy(probes_df, targets_df, radius, *args):
        join_calls.append(
            (radius, collect_sorted_tuples(targets_df.select("length").distinct()))
        )
        return hamming_join(probes_df, targets_df, radius, *args)

    monkeypatch.setattr("ringwatch.llm.decontamination.hamming_join", hamming_join_spy)
    item = generate_text(40, "item")
    folder = write_tables(
        spark,
        tmp_path,
        [(1, replace_random_words(item, 1, 0)), (2, generate_text(40, 2))],
        items=[(1, item)],
    )
    decontaminated_df = corpus_pipeline.remove_contaminated(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert collect_sorted_tuples(decontaminated_df, "doc_id") == [(2,)]
    assert join_calls == [(7, [(5,), (29,)])]


def test_decontamination_searches_shortest_windows_within_radius(
    either, tmp_path, monkeypatch
):
    pairs_within_radius, joined_pairs = [], []

    def hamming_join_spy(probes_df, targets_df, *args):
        pairs_df = probes_df.join(targets_df, "length").selectExpr(
            "doc_id", "item", "bit_count(simhash ^ target) AS distance"
        )
        pairs_within_radius.extend(
            collect_sorted_tuples(pairs_df.filter("distance <= 7"))
        )
        matches_df = hamming_join(probes_df, targets_df, *args)
        joined_pairs.extend(collect_sorted_tuples(matches_df, "doc_id", "item"))
        return matches_df

    monkeypatch.setattr("ringwatch.llm.decontamination.hamming_join", hamming_join_spy)
    # The benchmark items and their edited copies are synthetic.
    items = [(i, generate_text(5, i)) for i in range(200)]
    edited_rows = [(i, " ".join([*text.split()[:-1], "edit"])) for i, text in items]
    folder = write_tables(
        either, tmp_path, [*edited_rows, (200, items[0][1])], items=items
    )
    decontaminated_df = corpus_pipeline.remove_contaminated(
        either, either.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert sum(distance > 0 for *_, distance in pairs_within_radius) >= 5
    assert set(joined_pairs) == {
        (doc_id, item) for doc_id, item, _ in pairs_within_radius
    }
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == sort_rows(
        edited_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_of_empty_input(spark, tmp_path, name, stage):
    folder = write_tables(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert (
        result_df.collect() == []
        and result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    )
    assert result_df.columns == docs_df.columns or name == "mixing"
