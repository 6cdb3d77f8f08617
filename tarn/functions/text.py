"""Column expressions for cleaning and tokenizing review text.

In these patterns ``.`` does not match LF, CR, U+0085, U+2028 or U+2029, so tags are matched per
line. When a line has a '<' but no later '/>', the second alternative captures the rest of the line
and the replacement restores it. Otherwise every later '<' would rescan the line, in quadratic time.
"""

from collections.abc import Sequence
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    expr,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

# Standard cleaning removes '<.*/>' and '[^A-Za-z ]+', then replaces ' +' with one space. These
# (pattern, replacement) pairs are equivalent but faster. The letters are listed explicitly because
# character ranges are over ten times slower on Java 17 when several tasks share a JVM.
_GREEDY_TAGS = ("<(?:.*/>|(?<=(<))(.*))", "$1$2")
_NON_LETTERS = (f"[^{ascii_letters} ]", "")
_SPACE_RUNS = ("  +", " ")

_SINGLE_TAGS = ("<(?:.*?/>|(.*))", " $1")


def _replace_tags(text: Column, pattern: str, replacement: str) -> Column:
    return when(
        text.contains("/>"), regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def strip_tags(text: Column) -> Column:
    """Remove everything from the first '<' through the last subsequent '/>' on each line."""
    return _replace_tags(text, *_GREEDY_TAGS)


def strip_non_letters(text: Column) -> Column:
    """Remove all characters except ASCII letters and spaces, without inserting a separator."""
    return regexp_replace(text, *_NON_LETTERS)


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one, without trimming."""
    return regexp_replace(text, *_SPACE_RUNS)


def clean_text(text: Column) -> Column:
    """Apply standard cleaning: strip tags and non-letters, collapse spaces and lowercase."""
    return lower(collapse_spaces(strip_non_letters(strip_tags(text))))


def clean_text_keeping_words(text: Column) -> Column:
    """Clean text, keeping content between tags and treating tags and non-letters as separators."""
    spaced = regexp_replace(_replace_tags(text, *_SINGLE_TAGS), _NON_LETTERS[0], " ")
    return lower(trim(collapse_spaces(spaced)))


def split_words(cleaned_text: Column) -> Column:
    """Split cleaned text into words, preserving order and duplicates."""
    return array_remove(split(cleaned_text, " "), "")


def _normalize_text(text: Column) -> Column:
    return lower(strip_non_letters(strip_tags(text)))


def words(text: Column) -> Column:
    """Apply standard cleaning to raw text and split it into words."""
    return split_words(_normalize_text(text))


def words_sql(text: str) -> str:
    """Return :func:`words` as a SQL expression, so that cleaning can be saved with a model."""
    for pattern, replacement in (_GREEDY_TAGS, _NON_LETTERS):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}')"
    return f"array_remove(split(lower({text}), ' '), '')"


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words and empty strings, preserving order and duplicates."""
    # Only alphabetic stop words can match a cleaned token. A SQL string sends the whole list to
    # the JVM in one call.
    sql_literals = ", ".join(
        f"'{word}'" for word in ("", *filter(str.isalpha, stop_words))
    )
    return call_function(
        "filter", tokens, expr(f"word -> word NOT IN ({sql_literals})")
    )


def extract_terms(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokenize raw text as in :func:`words` and remove stop words."""
    return remove_stop_words(split(_normalize_text(text), " "), stop_words)
