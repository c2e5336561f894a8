"""Text cleaning and tokenising as native column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_boost(text: Column, times: int) -> Column:
    """Weight a field by repeating it, each copy followed by one space."""
    return F.repeat(F.concat(text, F.lit(" ")), times)


def letters_only(text: Column) -> Column:
    """Replace every character outside ASCII A-Z and a-z by a space."""
    return F.regexp_replace(text, "[^a-zA-Z]", " ")


def collapse_whitespace(text: Column) -> Column:
    """Turn each whitespace run into one space and trim the ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def normalize_term(value: Column) -> Column:
    """NULL to '', delete the 32 ASCII punctuation marks, lower-case; no trimming."""
    return F.lower(F.regexp_replace(F.coalesce(value, F.lit("")), r"\p{Punct}", ""))


def normalize_terms(values: Column) -> Column:
    """``normalize_term`` on every element; a NULL array gives []."""
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), normalize_term)


def merge_arrays(*arrays: Column) -> Column:
    """Concatenate arrays in order, keeping repeats and ''; NULL counts as []."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.coalesce(a, empty) for a in arrays])


def flatten_text(values: Column) -> Column:
    """Join array elements with one space."""
    return F.array_join(values, " ")


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case and split at every single whitespace character ('' gives [''])."""
    return F.split(F.lower(text), r"\s")


def tokenize_words(text: Column) -> Column:
    """Lower-case, split at every character outside ASCII letters, digits and '_',
    and drop empty pieces."""
    return F.filter(F.split(F.lower(text), r"\W"), lambda t: t != F.lit(""))


# Extra stop words of the research-guide corpus: site and platform words, and
# five local proper names.
GUIDE_STOP_WORDS = [
    "guide", "books", "database", "meta", "results", "https", "login", "updated", "david",
    "dillard", "use", "www", "search", "edu", "guides", "eric", "library", "find", "check",
    "doc", "administration", "want", "ebsco", "http", "r", "f", "google", "com", "less",
    "tinyurl", "isbn", "call", "number", "date", "c", "paley", "temple", "research",
]

# Extra stop words of the catalogue corpus: the country name that dominates
# geographic subdivisions, and every single letter.
CATALOGUE_STOP_WORDS = ["united", "states"] + list(string.ascii_lowercase)


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(df, input_col: str, output_col: str, extra: list[str]):
    """Drop tokens equal, ignoring case, to a stop word; order and repeats stay.

    Runs Spark's ``StopWordsRemover``, a hashed lookup inside the JVM.
    """
    from pyspark.ml.feature import StopWordsRemover

    words = english_stop_words() + [w for w in extra]
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col,
                               stopWords=words, caseSensitive=False)
    return remover.transform(df)
