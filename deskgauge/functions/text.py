"""Tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    collate,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
)

# A term is a maximal sequence of letters and combining marks, in any script.
TERM_PATTERN = r"[\p{L}\p{M}]+"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    # The UNICODE collation applies Unicode case mapping regardless of the JVM locale.
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def tokenize_casefolded(text: Column | str) -> Column:
    """Tokenize text into case-folded terms, handling letters such as the German sharp s."""
    return terms(upper(collate(text, "UNICODE")))


def with_bigrams(tokens: Column) -> Column:
    """Append bigrams to the tokens so that "not bad" can be distinguished from "bad"."""
    bigrams = transform(
        tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
    )
    return concat(tokens, array_compact(bigrams))
