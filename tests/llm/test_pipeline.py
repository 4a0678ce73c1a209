"""Test that each pipeline stage produces the expected output for the input it receives."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from docloom.llm.tables import read_documents
from docloom.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import Document, collect_checked, document, create_documents_df
from tests.support import read_records


def test_stages_on_sample_documents(spark, data_dir, sample_documents, token_ids):
    documents_df = read_documents(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        stage_outputs.append(sorted(documents_df.collect()))
    filtered, deduped, span_deduped, decontaminated, tokenized = stage_outputs
    assert all(
        tuple(output[0].asDict()) == Document._fields for output in stage_outputs[:-1]
    )

    labels = {
        record["doc_id"]: record["quality"]
        for record in read_records(data_dir, "labels")
    }
    input_counts = Counter(labels.values())
    output_counts = Counter(labels.get(row.doc_id) for row in filtered)
    assert set(filtered) <= set(sample_documents)
    assert (
        output_counts[1] >= 0.99 * input_counts[1]
        and output_counts[0] <= 0.05 * input_counts[0]
    )

    groups = brute_force.simhash_groups(filtered)
    assert deduped == [
        row for row, (_, component) in zip(filtered, groups) if row.doc_id == component
    ]

    remaining_texts = []
    for input_row, removed_mask in zip(
        deduped, brute_force.repeated_bytes(deduped, 400), strict=True
    ):
        retained_spans = brute_force.find_true_runs(
            not is_removed for is_removed in removed_mask
        )
        remaining_texts.append(
            "".join(
                input_row.text.encode()[a:b].decode(errors="ignore")
                for a, b in retained_spans
            )
        )
    for output_row, text in zip(
        span_deduped,
        brute_force.remove_duplicate_passages(remaining_texts, 50),
        strict=True,
    ):
        assert (output_row.text, output_row.n_chars) == (text, len(text))

    items = [
        (item["item_id"], item["text"]) for item in read_records(data_dir, "benchmark")
    ]
    hits = zip(span_deduped, brute_force.benchmark_hits(span_deduped, items))
    assert decontaminated == [
        row for row, (hit_mask, _) in hits if not brute_force.is_contaminated(hit_mask)
    ]

    assert (
        len(sample_documents) > len(filtered) > len(deduped) > len(decontaminated)
        and span_deduped != deduped
    )
    assert [(row.doc_id, row.token_ids, row.round_trips) for row in tokenized] == [
        (row.doc_id, token_ids(row.text), True) for row in decontaminated
    ]


def test_deduplicates_passages_of_many_short_words(spark, tmp_path):
    def generate_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    # Synthetic passages: over the word threshold only, under both, and over the byte threshold.
    passage = generate_words("p", 51)
    short_passage = generate_words("b", 49)
    long_passage = generate_words("l", 120)
    assert len(passage) < 400 < len(long_passage)
    cases = [
        (f"one {passage} two", f"one {passage} two"),
        (f"three\n{passage} four", "three\nfour"),
        (passage.replace(" ", "\n"), ""),
        (f"five {short_passage}", f"five {short_passage}"),
        (f"six {short_passage}", f"six {short_passage}"),
        (f"({long_passage})", "()"),
        (f"[{long_passage}]", "[]"),
        (None, None),
    ]
    documents, expected = (
        [document(*pair) for pair in enumerate(texts)] for texts in zip(*cases)
    )
    deduped_df = corpus_pipeline.remove_repeated_spans(
        spark, create_documents_df(spark, documents), str(tmp_path)
    )
    assert sorted(row[:5] for row in collect_checked(deduped_df)) == expected


def test_all_stages_handle_edge_case_documents(spark, odd, tmp_path):
    null_labels = pa.table({"doc_id": [None, 500], "quality": [1, None]})
    pq.write_table(null_labels, tmp_path / "labels.parquet")
    items = pa.table({"item_id": [None, 2], "text": ["two words", None]})
    pq.write_table(items, tmp_path / "benchmark.parquet")
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        odd = materialize(stage(spark, odd, str(tmp_path)))
    text_counts = Counter(row.text for row in collect_checked(odd))
    assert (
        text_counts[None],
        text_counts["one"],
        text_counts["Two Words"],
        text_counts["x" * 5_000],
    ) == (1, 1, 0, 0)
    tokenized = tokenize(spark, odd, str(tmp_path)).collect()
    assert len(tokenized) == text_counts.total() and all(
        row.round_trips for row in tokenized
    )


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
