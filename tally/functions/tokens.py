"""Tokenizers.

A word is a maximal run of characters other than the five default delimiters
of Java's StringTokenizer: space, tab, line feed, carriage return and form feed.
Vertical tab, no-break space and ideographic space belong to words; case,
punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pattern: a run of anything but space, tab, LF, CR and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Word pattern of a script mapper that splits on ASCII white space: the five
# separators above plus vertical tab.
ASCII_TOKEN_PATTERN = r"[^ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the words of ``text``, in order; null text gives null (no words)."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def ascii_tokens(text: Column | str) -> Column:
    """Array of the words of ``text`` when vertical tab also separates."""
    return F.regexp_extract_all(_col(text), F.lit(ASCII_TOKEN_PATTERN), 0)


def sorted_tokens(text: Column | str) -> Column:
    """The words of ``text`` in binary (UTF-8 byte) order, repeats kept."""
    return F.sort_array(tokens(text))


def run_starts(sorted_words: Column | str) -> Column:
    """1-based positions where a new run of equal words starts in a sorted array.

    ``sorted_words`` should name a column computed in an earlier projection, so
    the lambda reads the stored array instead of re-tokenizing per element.
    """
    toks = _col(sorted_words)
    n = F.size(toks)
    return F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n)
        & ((i == 1) | (F.try_element_at(toks, i) != F.try_element_at(toks, i - 1))),
    )


def runs(sorted_words: Column | str, starts: Column | str) -> Column:
    """Array of ``struct(word, tf)``: each distinct word of the sorted array and its
    number of occurrences, from the run starts of :func:`run_starts`.

    Counting runs inside the row gives per-document term frequencies without a
    shuffle: a document's words already sit in one row, whereas ``explode`` then
    ``groupBy(doc_id, word)`` would move every (document, word) pair across the
    network.
    """
    toks = _col(sorted_words)
    st = _col(starts)
    n = F.size(toks)
    return F.transform(
        st,
        lambda s, k: F.struct(
            F.try_element_at(toks, s).alias("word"),
            (F.coalesce(F.try_element_at(st, k + 2), n + 1) - s).cast("long").alias("tf"),
        ),
    )
