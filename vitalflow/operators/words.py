"""Word counts over text lines.

A word is a piece of a line between spaces and commas, exactly as written:
case matters, tabs and other characters stay inside words, and no Unicode
normalisation is done.  Empty pieces are dropped.  Counting is one
``explode`` plus one ``groupBy`` with map-side partial counts, so frequent
words do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word separators: space and comma.
WORD_SEPARATORS = "[ ,]"
# Documents are cut into lines at \n, \r\n or \r first; splitting at the line
# breaks too and dropping empty pieces gives the same words in one pass.
DOCUMENT_SEPARATORS = "[ ,\r\n]"


def words(df: DataFrame, col: str = "value", separators: str = WORD_SEPARATORS) -> DataFrame:
    """One row per word occurrence, column ``word``."""
    return df.select(F.explode(F.split(F.col(col), separators)).alias("word")).where(F.col("word") != "")


def word_count(df: DataFrame, col: str = "value", separators: str = WORD_SEPARATORS) -> DataFrame:
    """``word, count`` for every distinct word."""
    return words(df, col, separators).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``words``, the number of distinct words (zero when none)."""
    return word_count(df, col).agg(F.count(F.lit(1)).alias("words"))


def document_word_count(documents: DataFrame, col: str = "text") -> DataFrame:
    """Word counts over documents cut into lines first."""
    return word_count(documents, col, DOCUMENT_SEPARATORS)


def top_words(df: DataFrame, n: int = 100, col: str = "value") -> DataFrame:
    """The ``n`` most frequent words with exact counts.

    Exact counts are within any allowed error.  ``orderBy(...).limit(n)``
    plans as ``TakeOrderedAndProject``: each task keeps its own top ``n``
    and only those reach the final merge.  Ties break by word.
    """
    return word_count(df, col).orderBy(F.col("count").desc(), F.col("word")).limit(n)


def as_text_lines(counts: DataFrame) -> DataFrame:
    """Counts as ``(word,count)`` text lines, column ``value``."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


# Reference SQL (DuckDB).
WORD_COUNT_SQL = r"""
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ ,]')) AS w FROM text_lines)
WHERE w <> '' GROUP BY w
"""

DISTINCT_WORD_COUNT_SQL = f"SELECT count(*) AS words FROM ({WORD_COUNT_SQL})"

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ ,\r\n]')) AS w FROM documents WHERE text IS NOT NULL)
WHERE w <> '' GROUP BY w
"""
