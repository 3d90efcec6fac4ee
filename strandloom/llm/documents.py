"""The input contract and shared column helpers for the corpus operators.

A document table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- Null text is treated as empty, and text is never truncated.
- A null id is a valid id and sorts first.
- A document is identified by its id and text. Rows that duplicate both are the same document, and
  each gets its result. Rows that share only the id are distinct and ordered deterministically.
- Other columns are never read, so they cannot cause name collisions. Operators that return input
  rows preserve all their columns unchanged.
- An empty input produces an empty result with the usual schema.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOC_TYPE = "STRUCT<doc_id: BIGINT, variant: BIGINT>"
DOC_FIELD = f"doc {_DOC_TYPE}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_key() -> Column:
    """Build ``doc``, a join and sort key that identifies documents with null or reused ids too."""
    # Match the stored key's type exactly, so joins need no cast that would hide the partitioning.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(_DOC_TYPE).alias("doc")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``(doc, text)`` and any ``extra_cols`` for every row."""
    return docs.select(doc_key(), text_or_empty().alias("text"), *extra_cols)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct("*").alias("row")
