"""Reports on the word table: the number-by-region cross-tab, coverage, conflicts and gaps."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from docloom.functions.text import normalize_for_comparison
from docloom.operators.joins import salted_join
from docloom.operators.reshape import pivot
from docloom.operators.sequences import SkewAwareWindow, max_before
from docloom.sources.literals import literal_rows
from docloom.words.model import WORDS

# Regions in the standard report, in column order.
LISTED_REGIONS = (
    "Ambrelow",
    "Askvarn",
    "Brynthorn",
    "Caldrowe",
    "Corvenby",
    "Dovrenn",
    "Drumvel",
    "Elsmoth",
    "Eskrith",
    "Farrowen",
    "Fenvarrow",
    "Gildrath",
    "Hessowick",
    "Ilvermoor",
    "Jorrindale",
    "Kelvath",
    "Lothmere",
    "Murravel",
    "N.E. Thessock",
    "Nethrow",
    "Orvane (lower)",
    "Orvane (upper)",
    "Ostrevane",
    "Pellowick",
    "Quarrenby",
    "Rusmoth",
    "Selvarn",
    "Tarnovel",
    "Ulvrith",
    "Vessowen",
    "Wendrith",
    "Yarrowmoth",
    "Zelmere",
)


def cross_tab(
    words_df: DataFrame, regions: Iterable[str] = LISTED_REGIONS
) -> DataFrame:
    """Pivot to one row per number, ascending, and one column per region. Missing words are ''."""
    return pivot(
        words_df, "number", "region", "word", region_column_names(regions)
    ).orderBy("number")


def cross_tab_ignoring_case(
    words_df: DataFrame, regions: Iterable[str] = LISTED_REGIONS
) -> DataFrame:
    """Pivot like `cross_tab` on normalized region names, taking the maximum word on collisions."""
    grouped = words_df.groupBy(
        "number", normalize_for_comparison(col("region")).alias("region")
    )
    deduplicated_df = grouped.agg(F.max("word").alias("word"))
    return cross_tab(
        deduplicated_df, (region.lower().rstrip(" ") for region in regions)
    )


def report_coverage(
    words_df: DataFrame, regions: Iterable[str] = LISTED_REGIONS
) -> DataFrame:
    """Return each stored or listed region with its word count and cross-tab column name, if any.

    This identifies the columns that will be empty and the regions that the report omits.
    """
    column_regions = region_column_names(regions).items()
    listed_df = literal_rows(
        words_df.sparkSession, column_regions, "heading string, region string"
    )
    counts_df = words_df.groupBy("region").agg(count("*").alias("words"))
    return listed_df.join(counts_df, "region", "full").fillna(0, ["words"])


def find_conflicting_words(incoming_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return incoming words that differ from the stored word for their key, for manual review."""
    stored_df = words_df.withColumnRenamed("word", "stored_word")
    conflicts_df = salted_join(incoming_df, stored_df, WORDS.key).filter(
        "word <> stored_word"
    )
    return conflicts_df.selectExpr(
        "batch_id", *WORDS.key, "stored_word", "word AS offered_word"
    )


def region_column_names(regions: Iterable[str]) -> dict[str, str]:
    """A plain, unique column name for each region, such as `ne_thessock` for 'N.E. Thessock'."""
    region_by_column = {"number": ""}
    for region in regions:
        sanitized = re.sub(
            r"[^\w\s-]", "", unicodedata.normalize("NFKD", region.lower())
        )
        name = base_name = "_".join(re.findall(r"\w+", sanitized)) or "region"
        suffix = 1
        while name in region_by_column:
            suffix += 1
            name = f"{base_name}_{suffix}"
        region_by_column[name] = region
    del region_by_column["number"]
    return region_by_column


def find_large_regions(
    words_df: DataFrame, threshold: int = 20, max_columns: int = 2_000
) -> list[str]:
    """Return the regions with more than `threshold` words (a typical region has 20).

    Each becomes a cross-tab column, so a `ValueError` is raised if there are over `max_columns`.
    """
    large_regions_df = (
        words_df.groupBy("region").count().filter(col("count") > threshold)
    )
    regions = sorted(row.region for row in large_regions_df.take(max_columns + 1))
    if len(regions) > max_columns:
        raise ValueError(f"over {max_columns} regions have more than {threshold} words")
    return regions


def find_gaps(words_df: DataFrame) -> DataFrame:
    """Return each range of numbers, from 1 to a region's maximum, whose words are missing or empty.

    Rows are grouped by the preceding number with a non-empty word. Each group holds any empty
    words, followed by the next non-empty word, which ends the gap.
    """
    flagged_df = words_df.filter("number >= 1").selectExpr(
        "region", "number", "word <> '' AS is_named"
    )
    windowed_df = SkewAwareWindow(flagged_df, ["region"], "number").annotate(
        flagged_df, last_named=max_before(when(col("is_named"), col("number")))
    )
    bounds_df = windowed_df.selectExpr(
        "region",
        "is_named",
        "coalesce(last_named, 0) + 1 AS first_number",
        "if(is_named, number - 1, number) AS reach",
    )
    return (
        bounds_df.filter("reach >= first_number")
        .groupBy("region", "first_number")
        .agg(
            F.max("reach").alias("last_number"),
            (F.max("reach") - col("first_number") + 1).alias("missing"),
            count_if(~col("is_named")).alias("empty_words"),
        )
    )


def compare_by_region(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the rows before, after, removed and changed for each region in either snapshot."""
    joined_df = before_df.withColumnRenamed("word", "old").join(
        after_df.withColumnRenamed("word", "new"), list(WORDS.key), "full"
    )
    return joined_df.groupBy("region").agg(
        count("old").alias("rows_before"),
        count("new").alias("rows_after"),
        count_if(col("new").isNull()).alias("lost"),
        count_if(col("old") != col("new")).alias("changed"),
    )
