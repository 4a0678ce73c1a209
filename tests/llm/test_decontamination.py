"""Test decontamination against a brute-force lookup of every window, using synthetic benchmarks."""

from collections import Counter

import pytest

from docloom.definitions import build_definition_sql
from docloom.llm import queries
from docloom.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    mark_contamination,
)
from docloom.sources.literals import literal_rows
from tests.llm.brute_force import (
    benchmark_hits,
    is_contaminated,
    find_true_runs,
    sha256,
)
from tests.llm.samples import (
    collect_checked,
    document,
    create_documents_df,
    generate_text,
)
from tests.support import read_records, rows, run_duckdb_query

PASSAGE = generate_text("passage", 90, "south").split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE[:20])),
    (9, ", ".join(PASSAGE[5:30])),
    (9, " ".join(PASSAGE[60:73])),
    *((3, "TWO_words"), (3, "TWO_words"), (None, "one"), (4, "é É"), (5, "é é")),
    *((6, None), (7, " ?! ")),
]


def create_benchmark_df(spark, items):
    return literal_rows(spark, items, "item_id bigint, text string")


def test_sample_documents(spark, data_dir, sample_documents):
    items = [
        (item["item_id"], item["text"]) for item in read_records(data_dir, "benchmark")
    ]
    expected = Counter()
    for doc, (hit_mask, item_ids) in zip(
        sample_documents, benchmark_hits(sample_documents, items)
    ):
        digest = sha256(",".join(item_ids).encode())
        expected[
            doc.doc_id,
            len(hit_mask),
            sum(hit_mask),
            len(item_ids),
            digest,
            is_contaminated(hit_mask),
        ] += 1
    _, duckdb_rows = run_duckdb_query(
        data_dir, build_definition_sql("benchmark_overlap")
    )
    assert (
        rows(queries.benchmark_overlap(spark, data_dir))
        == expected
        == Counter(duckdb_rows)
    )


@pytest.mark.parametrize("broadcast_windows", [1000, 15])
def test_edge_case_documents_and_items(
    spark, odd, odd_documents, as_if_large, broadcast_windows
):
    marked_df = mark_contamination(
        odd,
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        broadcast_windows=broadcast_windows,
    )
    actual = collect_checked(marked_df)
    assert Counter(row[:5] for row in actual) == Counter(odd_documents)
    for row, (hit_mask, item_ids) in zip(
        actual, benchmark_hits(actual, BENCHMARK_ITEMS)
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(hit_mask),
            sum(hit_mask),
            item_ids,
        )
        assert (row.hit_spans, row.contaminated) == (
            find_true_runs(hit_mask),
            is_contaminated(hit_mask),
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    documents = [document(n, "secret" + " filler" * (n - 1)) for n in (19, 20, 21)]
    documents += [document(None, None)]
    clean_df = drop_contaminated(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, [(1, "Secret")]),
    )
    assert {row.doc_id for row in collect_checked(clean_df)} == {21, None}


def test_removes_benchmark_spans_from_text(spark):
    texts = ["A: Red fox! Stays, red-FOX red fox\n(end).", "red fox", "red hen ", None]
    documents_df = create_documents_df(
        spark, [document(*pair) for pair in enumerate(texts)]
    )
    actual = collect_checked(
        remove_benchmark_spans(
            documents_df, create_benchmark_df(spark, [(1, "red fox")])
        )
    )
    assert [row.text for row in sorted(actual)] == [
        "A! Stays\n(end).",
        "",
        "red hen ",
        None,
    ]


def test_empty_corpus_or_benchmark(spark, odd, odd_documents, empty):
    assert (
        collect_checked(
            mark_contamination(empty, create_benchmark_df(spark, BENCHMARK_ITEMS))
        )
        == []
    )
    assert drop_contaminated(odd, create_benchmark_df(spark, [])).count() == len(
        odd_documents
    )
