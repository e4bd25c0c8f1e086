"""Normalization and tokenization of genre lists and free-text tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalization rules. Stored feature names depend on these values.
TAG_MARKER = "__tag__"
MISSING_TEXT = "nan"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def normalize_text(text: Column | str) -> Column:
    """Uppercase text and replace spaces and hyphens with underscores.

    Both ``sci-fi`` and ``Sci Fi`` become ``SCI_FI``. The text is not trimmed. Null becomes
    lowercase ``nan``, which cannot collide with any normalized text.
    """
    for separator in " -":
        text = F.replace(text, F.lit(separator), F.lit("_"))
    return F.coalesce(F.upper(text), F.lit(MISSING_TEXT))


def normalize_tag(tag: Column | str) -> Column:
    """Normalize a tag and add the tag prefix: ``so-so`` becomes ``__tag__SO_SO``."""
    return F.concat(F.lit(TAG_MARKER), normalize_text(tag))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def genre_terms(genres: Column | str) -> Column:
    """Tokenize a raw genre list into terms sorted by code point, keeping duplicates."""
    return F.sort_array(tokenize(normalize_text(genres)))


def tag_terms(normalized_tag: Column | str) -> Column:
    """Tokenize a normalized tag.

    Tags are normalized again when added to a movie's tag document, so the first term has the
    prefix twice: ``__tag__SO_SO`` becomes ``__tag____tag__so_so``.
    """
    return tokenize(normalize_tag(normalized_tag))


def count_terms(terms: Column) -> Column:
    """Return an array with one struct of ``term`` and ``term_count`` per distinct term."""

    def count_term(term: Column) -> Column:
        count = F.size(terms) - F.size(F.array_remove(terms, term))
        return F.struct(term.alias("term"), count.cast("long").alias("term_count"))

    return F.transform(F.array_distinct(terms), count_term)
