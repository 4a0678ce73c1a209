"""Finding and removing benchmark text in training documents, with built-in functions only.

Texts are normalised to words: A-Z is lower-cased, and ASCII other than letters and digits separates
words. A benchmark item gives a window for each run of `window_words` words, or one for all its
words if it has fewer. The hashes of the windows are broadcast, every document is scanned against
them without a shuffle, and the few windows that hit are verified by their words.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from docloom.llm.corpus import pack_row, sparse_join, stored_steps, unpack_row
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import materialize

# Listed one by one, because Java then tests a bitmap where it would test ranges in turn.
_SEPARATOR_CHARS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_WITH_LEADING_SEPARATORS = f"[{_SEPARATOR_CHARS}]*+[^{_SEPARATOR_CHARS}]*+"
_WORDS_PER_TOLERATED_HIT = 20
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """Add what each document shares with the items (`item_id`, `text`) of a benchmark.

    - `n_words`, and `n_hit`, the words inside an occurrence of any window;
    - `hit_spans`: their maximal runs (`start`, `end`), counted in words from 0, end excluded;
    - `item_ids`: the distinct ids of the items that occur, as sorted strings;
    - `contaminated`: whether any word, and at least one in twenty, is hit.

    Null texts have no words. An item with a null id hits words like any other but isn't listed.
    At most about `broadcast_windows` hashes are broadcast at once; a benchmark with more takes one
    scan of the documents for each such block.
    """
    marked = _with_hits(documents, benchmark, window_words, broadcast_windows)
    counted = marked.withColumn("n_words", _word_count())
    results = {
        name: col(name) for name in ("n_words", "n_hit", "hit_spans", "item_ids")
    }
    return unpack_row(
        counted, {**results, "contaminated": _is_contaminated(col("n_words"))}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """The documents that `mark_contamination` doesn't find contaminated, unchanged."""
    marked = _with_hits(documents, benchmark, window_words, broadcast_windows)
    return unpack_row(marked.filter(~_is_contaminated(_word_count())))


def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """Remove every hit word from `text`, with the separators before it. The rest stays as it is."""
    marked = _with_hits(documents, benchmark, window_words, broadcast_windows)
    pieces = regexp_extract_all("row.text", lit(_WORD_WITH_LEADING_SEPARATORS), 0)
    split = marked.withColumn("pieces", when(col("n_hit") > 0, pieces))
    gaps = zip_with(
        array_prepend("hit_spans.end", 0),
        array_append("hit_spans.start", size("pieces")),
        lambda start, end: array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    text = when(col("n_hit") > 0, array_join(gaps, "")).otherwise(col("row.text"))
    return unpack_row(split, {"text": text})


def _split_words(text: str) -> Column:
    return array_remove(F.split(coalesce(text, lit("")), f"[{_SEPARATOR_CHARS}]+"), "")


def _word_count() -> Column:
    return size(_split_words("row.text")).cast("bigint")


def _is_contaminated(n_words: Column) -> Column:
    return (col("n_hit") > 0) & (_WORDS_PER_TOLERATED_HIT * col("n_hit") >= n_words)


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    broadcast_windows: int,
) -> DataFrame:
    """The packed rows with `n_hit`, `hit_spans` and `item_ids`."""
    rows = documents.select(pack_row(), "doc_id", xxhash64("text").alias("text_hash"))
    with stored_steps(documents.sparkSession) as scratch:
        windows = scratch.materialize(_build_benchmark_windows(benchmark, window_words))
        per_length = dict(windows.groupBy("length").count().collect())
        blocks = max(1, math.ceil(sum(per_length.values()) / broadcast_windows))
        lengths = lit(sorted(per_length) or [window_words])
        scanned = _windows(rows.select(*_DOCUMENT_KEY, "row.text"), lengths)
        candidates = []
        for block in range(blocks):
            hashes = windows.filter(pmod("hash", lit(blocks)) == block).select("hash")
            hit = scanned.join(broadcast(hashes), "hash", "left_semi")
            candidates.append(
                scratch.materialize(
                    hit.select(*_DOCUMENT_KEY, "start", _normalized_phrase())
                )
            )
        verified = salted_join(union_all(candidates), windows, ["phrase"])
        hits = materialize(_aggregate_hits_by_document(verified))
    marked = sparse_join(rows, hits, _DOCUMENT_KEY, "left", nulls_match=["doc_id"])
    return marked.select(
        "row",
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), "text")
    windows = _windows(items, array(least(size("words"), lit(window_words))))
    return windows.groupBy("hash", "length", _normalized_phrase()).agg(
        collect_set("item_id").alias("items")
    )


def _windows(texts: DataFrame, lengths: Column) -> DataFrame:
    """A row for each `start` and `length` at which a window fits into `words`, with its `hash`.

    Generated code passes the arrays along by reference, so a row costs only its hash. The hash
    ignores all case, which is far cheaper than folding A-Z alone; `_phrase` is exact.
    """
    last_start = size("words") - col("length")
    starts = when((col("length") > 0) & (last_start >= 0), sequence(lit(0), last_start))
    return (
        texts.withColumn("words", _split_words("text"))
        .withColumn(
            "word_hashes", transform("words", lambda word: xxhash64(lower(word)))
        )
        .withColumn("length", explode_outer(lengths))
        .withColumn("start", explode(starts))
        .withColumn("hash", expr("xxhash64(slice(word_hashes, start + 1, length))"))
    )


def _normalized_phrase() -> Column:
    words = expr("array_join(slice(words, start + 1, length), ' ')")
    return translate(words, ascii_uppercase, ascii_lowercase).alias("phrase")


def _aggregate_hits_by_document(verified: DataFrame) -> DataFrame:
    """Each set holds at most the positions of one document, or the items of the benchmark."""
    gathered = verified.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "length")).alias("windows"),
        collect_set("items").alias("items"),
    )
    positions = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    return (
        gathered.selectExpr(
            *_DOCUMENT_KEY,
            f"sort_array(array_distinct({positions})) AS hit",
            "sort_array(array_distinct(flatten(items))) AS item_ids",
        )
        .selectExpr("*", "transform(hit, position -> position + 1) AS after")
        .selectExpr(
            "*", "array_except(hit, after) AS start", "array_except(after, hit) AS end"
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "size(hit) AS n_hit",
            "arrays_zip(start, end) AS hit_spans",
            "item_ids",
        )
    )
