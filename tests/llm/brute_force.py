"""Brute-force reference implementations that compute expected results for the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def utf8(text) -> bytes:
    return (text or "").encode()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def nulls_last(doc_id):
    return math.inf if doc_id is None else doc_id


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of true values."""
    spans, position = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(position, position + length)] * flag
        position += length
    return spans


def fingerprint(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", utf8(text).lower())
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hash_bits = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def simhash_groups(documents, max_distance=2) -> list[tuple]:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component."""
    fingerprints = [fingerprint(doc.text) for doc in documents]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    doc_ids = defaultdict(list)
    for doc, value in zip(documents, fingerprints):
        doc_ids[min(components[value])].append(doc.doc_id)
    return [
        (value, min(doc_ids[min(components[value])], key=nulls_last))
        for value in fingerprints
    ]


def benchmark_words(text) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower()))


def benchmark_hits(documents, items) -> list[tuple[list[bool], list[str]]]:
    """Return each document's per-word match mask and the IDs of the matching benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        for ngram in sliding_windows(words, min(13, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc in documents:
        words = benchmark_words(doc.text)
        match_mask, matched_ids = [False] * len(words), set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (match_mask, sorted(str(item_id) for item_id in matched_ids - {None}))
        )
    return results


def is_contaminated(match_mask) -> bool:
    return any(match_mask) and 20 * sum(match_mask) >= len(match_mask)


def repeated_bytes(documents, length) -> list[list[bool]]:
    """Return a mask per document of the bytes in any `length`-byte substring that is duplicated."""
    texts = [utf8(doc.text) for doc in documents]
    digests = [
        list(map(xxhash.xxh3_128_digest, sliding_windows(text, length)))
        for text in texts
    ]
    counts = Counter(digest for doc_digests in digests for digest in doc_digests)
    masks = []
    for text, doc_digests in zip(texts, digests):
        mask = [False] * len(text)
        for start, end in find_true_runs(counts[digest] > 1 for digest in doc_digests):
            mask[start : end + length - 1] = [True] * (end + length - 1 - start)
        masks.append(mask)
    return masks


def remove_duplicate_passages(texts, length) -> list[str]:
    """Remove word n-grams that appear in an earlier text, along with their trailing whitespace."""
    seen, results = set(), []
    for text in map(utf8, texts):
        ngrams, tokens = sliding_windows(tuple(text.split()), length), re.findall(
            rb"\S+\s*", text
        )
        for start, end in find_true_runs(ngram in seen for ngram in ngrams):
            tokens[start : end + length - 1] = [b""] * (end + length - 1 - start)
        results.append(b"".join([re.match(rb"\s*", text)[0], *tokens]).decode())
        seen.update(ngrams)
    return results


def repeated_words(documents, length=13) -> list[tuple[list[bytes], int]]:
    """Drop n-grams shared with a lower-ID document; return (remaining words, removed count) per doc."""
    tokenized_docs = [tuple(utf8(doc.text).split()) for doc in documents]
    min_id_by_ngram = {}
    for doc, words in zip(documents, tokenized_docs):
        for ngram in sliding_windows(words, length):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, math.inf), nulls_last(doc.doc_id)
            )
    results = []
    for doc, words in zip(documents, tokenized_docs):
        mask = [False] * len(words)
        for start, ngram in enumerate(sliding_windows(words, length)):
            if min_id_by_ngram[ngram] < nulls_last(doc.doc_id):
                mask[start : start + length] = [True] * length
        results.append((drop_masked(words, mask), sum(mask)))
    return results


def drop_masked(sequence, mask) -> list:
    return [item for item, is_masked in zip(sequence, mask) if not is_masked]


def bm25_ranking(documents, k1=1.2, b=0.75):
    """Return a function that maps query text to all (score, doc_id) matches, highest score first."""

    def count_terms(text):
        return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))

    corpus_term_freqs = [count_terms(doc.text) for doc in documents]
    doc_freqs = Counter(term for term_freqs in corpus_term_freqs for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for term_freqs in corpus_term_freqs) / len(
        corpus_term_freqs
    )

    def score(query_terms, term_freqs):
        saturation = k1 * (1 - b + b * term_freqs.total() / avg_doc_length)
        return math.fsum(
            math.log(
                1
                + (len(corpus_term_freqs) - doc_freqs[term] + 0.5)
                / (doc_freqs[term] + 0.5)
            )
            * (term_freqs[term] * (k1 + 1) / (term_freqs[term] + saturation))
            for term in query_terms.keys() & term_freqs.keys()
        )

    def rank_documents(text):
        query_terms = count_terms(text)
        scored = [
            (score(query_terms, term_freqs), doc.doc_id)
            for doc, term_freqs in zip(documents, corpus_term_freqs)
        ]
        matches = [match for match in scored if match[0]]
        return sorted(matches, key=lambda match: (-match[0], nulls_last(match[1])))

    return rank_documents
