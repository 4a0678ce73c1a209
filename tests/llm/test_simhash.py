"""Test SimHash fingerprints, near-duplicate pairs and groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from docloom.llm import queries
from docloom.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from docloom.sources.literals import literal_rows
from tests.llm import brute_force
from tests.llm.samples import (
    collect_checked,
    document,
    create_documents_df,
    generate_text,
)
from tests.support import rows


def signed(value):
    return value - (value >> 63 << 64)


def test_sample_documents(spark, data_dir, sample_documents):
    groups = zip(sample_documents, brute_force.simhash_groups(sample_documents))
    assert rows(queries.simhash_groups(spark, data_dir)) == Counter(
        (doc.doc_id, f"{fingerprint:016x}", component)
        for doc, (fingerprint, component) in groups
    )


def test_edge_case_documents(odd, odd_documents, as_if_large):
    groups = zip(odd_documents, brute_force.simhash_groups(odd_documents))
    assert rows(find_near_duplicate_groups(odd)) == Counter(
        (doc.doc_id, signed(fingerprint), component)
        for doc, (fingerprint, component) in groups
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_all_pairs_within_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)}
    while len(fingerprints) < 150:
        flipped_bits = rng.sample([0, 1, 2, 3, 17, 40, 61, 62, 63], rng.randint(1, 3))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = literal_rows(
        spark, zip(map(signed, fingerprints)), "fingerprint bigint"
    )
    assert rows(find_near_duplicate_pairs(fingerprints_df, max_distance)) == Counter(
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    documents = [
        *(
            document(9, long_text),
            document(4, f"{long_text} end"),
            document(None, long_text.upper()),
        ),
        *(
            document(5, duplicate_text),
            document(5, duplicate_text),
            document(5, "the same id with another text"),
        ),
        *(document(None, null_id_text), document(None, f" {null_id_text}")),
        *(document(7, None), document(8, ""), document(6, "alone")),
    ]
    deduped = collect_checked(
        drop_near_duplicates(create_documents_df(spark, documents))
    )
    assert Counter(row.doc_id for row in deduped) == Counter([4, 5, 5, None, 7, 6])


def test_empty_input(empty):
    assert find_near_duplicate_groups(empty).collect() == []
    assert collect_checked(drop_near_duplicates(empty)) == []
