"""Tokenization and stop word removal for the classifier.

A *token* is a piece of lowercased text delimited by whitespace characters. A *term* is a token that is not a
stop word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewatch.functions.quoting import sql_name, sql_string

# Space, tab, line feed, vertical tab, form feed and carriage return: the characters matched by Java's \s.
SEPARATORS = " \t\n\v\f\r"


def tokens(text_col: str) -> Column:
    """Tokenize a text column, keeping punctuation and non-trailing empty tokens. Null yields an empty array."""
    return F.expr(_tokens_sql(text_col))


def terms(text_col: str, stop_words: Iterable[str]) -> Column:
    """Tokenize a text column and remove stop words, preserving order and duplicates."""
    in_list = ", ".join(map(sql_string, normalize_stop_words(stop_words)))
    return (
        F.expr(f"filter({_tokens_sql(text_col)}, _token -> _token NOT IN ({in_list}))")
        if in_list
        else tokens(text_col)
    )


def normalize_stop_words(words: Iterable[str]) -> tuple[str, ...]:
    """Lowercase, deduplicate and sort stop words."""
    return tuple(sorted({word.lower() for word in words}))


def _tokens_sql(text_col: str) -> str:
    """Build the tokenizer SQL. The root collation makes ``lower`` use Unicode defaults, not the executor's locale."""
    quoted_col = sql_name(text_col)
    lowercase_sql = f"lower(rtrim({sql_string(SEPARATORS)}, {quoted_col}) COLLATE UNICODE) COLLATE UTF8_BINARY"
    return rf"if({quoted_col} NOT RLIKE r'\A\s+\z', split({lowercase_sql}, r'\s'), array())"
