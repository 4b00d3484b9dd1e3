"""The one tokenizer every text analysis shares.

Text is split on runs of white space -- space, tab, line feed, carriage
return, form feed and vertical tab -- and empty pieces are dropped.  Words are
the lower-cased pieces; punctuation stays attached, and no other normalisation
is applied, so ``Cat`` and ``cat.`` are different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate words: space, \t, \n, \r, \f, \v.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]+"


def pieces(text: Column | str) -> Column:
    """The non-empty pieces of ``text`` between runs of white space, case kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(col, WHITESPACE), "")


def words(text: Column | str) -> Column:
    """The lower-cased pieces of ``text``; NULL text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return pieces(F.lower(col))
