"""XML-row attributes and HTML entity decoding.

A dump line such as ``<row Id="1" UserId="9" Text="a &amp; b" />`` is read as the
map of its complete ``name="value"`` pairs. Values are trimmed of the control and
space characters U+0000 to U+0020 and then HTML-decoded once, so ``&amp;lt;``
becomes ``&lt;``. A repeated name keeps its last value. An empty value in the
last pair of a line counts as missing (null); an empty value elsewhere is ``''``.
Lines without a complete pair give an empty map. Malformed lines never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One attribute: a name without white space, '=', '"' or '<', then ="value".
ATTR_PATTERN = r'([^\s="<]+)="([^"]*)"'

# Leading or trailing characters U+0000 to U+0020 (what Java's String.trim removes).
TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Decoder for HTML 4 named entities and numeric references up to U+FFFF; other
# references (&apos;, unknown names, code points above U+FFFF, a bare &) stay as
# written. It ships with Spark, so decoding stays inside the JVM.
ENTITY_DECODER_CLASS = "org.apache.commons.lang.StringEscapeUtils"
ENTITY_DECODER_METHOD = "unescapeHtml"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def decode_entities(c: Column | str) -> Column:
    """Decode HTML entities once. Values without ``&`` are returned unchanged and
    null stays null (the decoder itself would turn null into the text 'null')."""
    c = _col(c)
    return F.when(
        c.contains("&"),
        F.reflect(F.lit(ENTITY_DECODER_CLASS), F.lit(ENTITY_DECODER_METHOD), c),
    ).otherwise(c)


def clean_value(c: Column | str) -> Column:
    """Trim, then decode entities once."""
    return decode_entities(java_trim(c))


def attribute_names(line: Column | str) -> Column:
    return F.regexp_extract_all(_col(line), F.lit(ATTR_PATTERN), 1)


def attribute_values(line: Column | str) -> Column:
    return F.regexp_extract_all(_col(line), F.lit(ATTR_PATTERN), 2)
