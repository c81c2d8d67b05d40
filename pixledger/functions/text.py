"""Tokenization and substring matching for captions and paths, with Unicode-aware lowercasing but no normalization."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into an array of letter and decimal digit runs, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def tokenize_search_terms(terms: Iterable[str]) -> list[str]:
    """Return the distinct tokens in the search terms, using the same tokenization as `words`."""
    groups = groupby(
        " ".join(terms).lower(), lambda char: char.isalpha() or char.isdecimal()
    )
    return list(dict.fromkeys("".join(chars) for is_word, chars in groups if is_word))


def contains_ignore_case(text: Column | str, term: str) -> Column:
    """Return whether the text contains the term, ignoring case. The term is matched literally, with no wildcards."""
    return lower(text).contains(lower(lit(term)))
