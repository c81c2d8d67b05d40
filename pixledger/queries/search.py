"""Search queries over the latest captions and file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import keywords, search
from pixledger.plans.discovery import (
    refresh_substring_index,
    refresh_word_index,
    search_substrings,
)
from pixledger.plans.keywords import search_keywords, read_postings, update_keywords
from pixledger.queries.inputs import read_contents, read, create_scratch_warehouse
from pixledger.queries.reports import COLLECTION_IMAGES_SQL
from pixledger.queries.subqueries import COLLECTION_FILES, latest_captions_sql
from pixledger.schemas import CAPTIONS, WORD_INDEX
from pixledger.sources.warehouse import Warehouse

# Edge cases for the substring index: non-Latin scripts, case, spaces, wildcard characters, short terms and no matches.
SAMPLE_TERMS = (
    "bird",
    "птиц",
    "ЦАПЛЯ В",
    "snowy peak",
    "caf\u00e9",
    "50%",
    "_dsc",
    "ow",
    "山",
    "zebra crossing",
)

_CAPTION_WORDS = rf"(SELECT hash, regexp_extract_all(lower(caption), '[\pL\p{{Nd}}]+') AS words FROM {latest_captions_sql()})"


def caption_word_index(spark: SparkSession, location: str) -> DataFrame:
    """Build the keyword index and return the content hash, occurrence and file counts for each word."""
    index_warehouse = create_scratch_warehouse(spark)
    refresh_word_index(Warehouse(spark, location), index_warehouse)
    return search.compute_word_totals(index_warehouse[WORD_INDEX])


CAPTION_WORD_INDEX_SQL = f"""
SELECT word, count(DISTINCT hash) AS hashes, count(DISTINCT (hash, place)) AS occurrences,
       count(DISTINCT abs_filename) AS files
FROM (SELECT hash, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_CAPTION_WORDS})
JOIN core_metadata USING (hash) GROUP BY word
"""


def ranked_image_search(
    spark: SparkSession,
    location: str,
    words: Sequence[str] = ("bird", "lake", "snow"),
    results: int = search.MAX_RESULTS,
) -> DataFrame:
    """Return the collection images whose captions best match the search words, ranked by BM25 score."""
    return search.ranked_image_search(
        read_contents(spark, location), *read(spark, location, CAPTIONS), words, results
    )


RANKED_IMAGE_SEARCH_SQL = f"""
WITH documents AS (
    SELECT *, len(words) AS d, count(*) OVER () AS total, avg(len(words)) OVER () AS a
    FROM (SELECT hash, max(abs_filename) AS abs_filename FROM {COLLECTION_FILES} NATURAL JOIN core_metadata GROUP BY 1)
    JOIN {_CAPTION_WORDS} USING (hash)
), hits AS (
    SELECT hash, abs_filename, d, total, a, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT *, unnest(words) AS word FROM documents) WHERE word IN ('bird', 'lake', 'snow')
    GROUP BY hash, abs_filename, d, total, a, word
), scored AS (
    SELECT hash, abs_filename,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / a))) AS score
    FROM hits GROUP BY ALL
)
SELECT hash, (row_number() OVER (ORDER BY round(score, 9) DESC, hash))::INT AS rank, score, abs_filename
FROM scored QUALIFY rank <= 100
"""


def indexed_ranked_search(
    spark: SparkSession,
    location: str,
    words: Sequence[str] = ("bird", "lake", "snow"),
    results: int = search.MAX_RESULTS,
) -> DataFrame:
    """Build the keyword postings and rank collection images using only the postings for the search words."""
    index_warehouse = create_scratch_warehouse(spark)
    update_keywords(Warehouse(spark, location), index_warehouse)
    return search_keywords(index_warehouse, words, results)


INDEXED_RANKED_SEARCH_SQL = RANKED_IMAGE_SEARCH_SQL


def word_completions(
    spark: SparkSession,
    location: str,
    prefix: str = "B",
    results: int = keywords.MAX_SUGGESTIONS,
) -> DataFrame:
    """Build the keyword postings and suggest the most common caption words that start with `prefix`."""
    index_warehouse = create_scratch_warehouse(spark)
    update_keywords(Warehouse(spark, location), index_warehouse)
    return keywords.suggest_completions(read_postings(index_warehouse), prefix, results)


WORD_COMPLETIONS_SQL = f"""
FROM ({CAPTION_WORD_INDEX_SQL}) WHERE starts_with(word, 'b') ORDER BY hashes DESC, word LIMIT 10
"""


def substring_index(
    spark: SparkSession, location: str, terms: Sequence[str] = SAMPLE_TERMS
) -> DataFrame:
    """Build the substring index and, for each term, look up the images whose latest caption or path contains it."""
    index_warehouse = create_scratch_warehouse(spark)
    refresh_substring_index(Warehouse(spark, location), index_warehouse)
    return search_substrings(index_warehouse, terms)


SUBSTRING_INDEX_SQL = f"""
SELECT term, abs_filename, coalesce(contains(lower(latest_caption), lower(term)), false) AS in_caption,
       contains(lower(rel_filename), lower(term)) AS in_path
FROM (SELECT *, unnest({list(SAMPLE_TERMS)}) AS term FROM ({COLLECTION_IMAGES_SQL})) WHERE in_caption OR in_path
"""
