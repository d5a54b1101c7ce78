"""Text conventions shared by the corpus operators.

Words are maximal runs of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). In Python tasks the same
words come from ``bytes.split()``, and ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The array of words of ``text``; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def text_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the text as UTF-8 bytes, a null text as none: the input of Python tasks."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to differ from every column of ``table``."""
    taken, free = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
