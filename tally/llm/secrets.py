"""Finding credentials in texts, also where they are encoded.

A worklist starts with the text itself. Each layer is scanned, and what it encodes
becomes further layers: percent escapes, Unicode escapes, base64 and compressed
data, in any nesting, until nothing new turns up. A layer seen before at the same place
of the text isn't opened again. Every layer knows which part of the original text each of its characters
comes from, so all findings are spans of the original, in code points.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.columns import add_by_text

#: What counts as a secret: the kind, its pattern, the group whose length counts, its least length.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
#: Escapes within escapes are opened one by one so many times; what is nested deeper, all at once.
LEVELS = 4
NESTED = re.compile(r"[%\\][%\\0-9A-Za-z]+")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
#: Sixteen characters of base64 or more. Lines may break them, also in quoted mail or as escapes in a string.
CODE, BREAK = "[A-Za-z0-9+/_-]", r"(?:[ \t]*+\r?\n[ \t>]*+|(?:\\r)?\\n)"
BASE64 = re.compile(rf"(?<!{CODE})(?=(?:{CODE}{BREAK}?){{16}}){CODE}++(?:{BREAK}{CODE}++)*+={{0,2}}")
BREAKS = re.compile(BREAK)
#: First bytes of compressed data, and what opens it by the first of them.
MAGIC = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00|x[\x01^\x9c\xda]")
OPENERS = {b"\x1f": lambda: zlib.decompressobj(31), b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor, b"x": zlib.decompressobj}
#: What decoded bytes must hold to be worth a look: part of a name, a value or a code, or compressed data.
PROMISING = re.compile(rb"[A-Za-z0-9+/_%\\-]{4}|" + MAGIC.pattern)
#: Compressed data is read by so many bytes, and unpacked into pieces of about this size.
READ, PIECE = 1 << 12, 4 << 20
#: Up to the last character that stands in no secret and no code, where a piece can end.
OUTSIDE = re.compile(rb"""(?s).*[^A-Za-z0-9+/_.=:"'%\\\s>-]""")

Span = tuple[int, int, int]  # start, kind, end


def scan(text: str) -> list[Span]:
    """The secrets that stand in a text as they are."""
    found = []
    if ":" in text or "=" in text:
        low = text.lower()
        if any(n in low for n in NAMES):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def unescaped(text: str, pattern: re.Pattern, size: int) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with its escapes replaced, and each character's start and end in it.
    ``size``: characters that an escape has for each byte, or 0 for Unicode escapes."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(text):
        if size:
            new = bytes.fromhex(m[0].replace("%", "")).decode("latin-1")
            begin = m.start() + size * np.arange(len(new))
            places = begin, begin + size
        else:
            units = [(x.start(), x.end(), int(x[0][2:], 16)) for x in re.finditer(r"\\u.{4}|\\x..", m[0])]
            new = b"".join(u.to_bytes(2, "little") for _, _, u in units).decode("utf-16-le", "replace")
            last = np.cumsum([1 + (ord(c) > 0xFFFF) for c in new])
            first = np.concatenate([[0], last[:-1]])
            places = m.start() + np.array([units[i][0] for i in first]), m.start() + np.array([units[i - 1][1] for i in last])
        parts += [text[at : m.start()], new]
        starts += [np.arange(at, m.start()), places[0]]
        ends += [np.arange(at, m.start()) + 1, places[1]]
        at = m.end()
    if not parts:
        return None
    rest = np.arange(at, len(text))
    return "".join([*parts, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])


def escape_size(chars: list[tuple[str, int, int]]) -> int:
    """The number of characters of the escape that ``chars`` end with, the last being a hex digit; 0 if none."""
    for mark, size, digits in (("%", 3, 2), ("\\x", 4, 2), ("\\u", 6, 4)):
        if len(chars) >= size and chars[-size][0] == mark[0] and (len(mark) == 1 or chars[1 - size][0] == mark[1]):
            return size if all(c in HEX_DIGITS for c, _, _ in chars[-digits:]) else 0
    return 0


def fully_unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """As ``unescaped`` for all escapes, and for those that come about by replacing others, until
    none is left. Takes time in proportion to the text, however deep the nesting."""
    parts, starts, ends, at = [], [], [], 0
    for m in NESTED.finditer(text):
        done: list[tuple[str, int, int]] = []
        for i, c in enumerate(m[0], m.start()):
            done.append((c, i, i + 1))
            while done[-1][0] in HEX_DIGITS and (size := escape_size(done)):
                code = "".join(c for c, _, _ in done[-size:]).lstrip("%\\ux")
                done[-size:] = [(chr(int(code, 16)), done[-size][1], done[-1][2])]
        if len(done) < len(m[0]):
            new, begin, end = zip(*done, strict=True)
            parts += [text[at : m.start()], *new]
            starts += [np.arange(at, m.start()), np.array(begin)]
            ends += [np.arange(at, m.start()) + 1, np.array(end)]
            at = m.end()
    if not parts:
        return None
    rest = np.arange(at, len(text))
    return "".join([*parts, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])


def unpacked(raw: bytes, start: int) -> Iterator[tuple[bytes, int, bool]]:
    """What the compressed data at ``start`` and others joined to it hold, bit by bit, each
    with how far ``raw`` is read and whether the data ends there. Stops where it is broken."""
    while MAGIC.match(raw, start):
        opener, at = OPENERS[raw[start : start + 1]](), start
        while not opener.eof:
            data = getattr(opener, "unconsumed_tail", b"")
            if not data and getattr(opener, "needs_input", True):
                data = raw[at : at + READ]
                at += len(data)
            try:
                out = opener.decompress(data, PIECE)
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                return
            if not (data or out or opener.eof) and at == len(raw):
                return
            yield out, at - len(opener.unused_data), opener.eof
        start = at - len(opener.unused_data)


def compressed(raw: bytes, begun: bool = False) -> Iterator[tuple[int, int]]:
    """Start and end of all compressed data in ``raw``. The two first bytes of zlib data also
    occur in other text, so that it counts only if whole or, with ``begun``, cut off by the end."""
    at = 0
    while m := MAGIC.search(raw, at):
        start = end = m.start()
        whole = False
        for _, end, ended in unpacked(raw, start):
            whole |= ended
        if end > start and (whole or m[0][:1] != b"x" or begun and end == len(raw)):
            yield start, end
            at = end
        else:
            at = start + 1


def pieces(raw: bytes, start: int) -> Iterator[bytes]:
    """The compressed data at ``start`` unpacked, in pieces that part no secret and no code."""
    held, most = bytearray(), PIECE
    for out, _, _ in unpacked(raw, start):
        held += out
        if len(held) >= most:
            m = OUTSIDE.match(held)
            cut = m.end() if m else 0
            cut = next((a for a, b in compressed(bytes(held), True) if a < cut and (b > cut or b == len(held))), cut)
            if cut:
                yield bytes(held[:cut])
                del held[:cut]
            most = max(PIECE, 2 * len(held))
    yield bytes(held)


def decoded(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """What base64 in ``text`` stands for, a character for each byte, with each one's start
    and end. Where other characters of its alphabet stand before it, such as a path, it can
    begin at any of them, so that all four ways to group the characters are read."""
    for m in BASE64.finditer(text):
        body = m[0].rstrip("=")
        edges = [0, *(x for b in BREAKS.finditer(body) for x in b.span()), len(body)]
        lines = list(zip(edges[::2], edges[1::2], strict=True))
        code = "".join(body[a:b] for a, b in lines).replace("-", "+").replace("_", "/")
        at = None
        for first in range(4):
            size = len(code) - first
            size -= size % 4 == 1
            raw = binascii.a2b_base64(code[first : first + size] + "=" * (-size % 4))
            if not PROMISING.search(raw):
                continue
            if at is None:
                at = m.start() + np.concatenate([np.arange(a, b) for a, b in lines])
            byte = np.arange(len(raw))
            ends = at[first - (-(byte + 1) * 4 // 3) - 1] + 1
            if MAGIC.search(raw):
                ends[-1] = m.end()  # compressed data counts with its padding
            yield raw.decode("latin-1"), at[first + byte * 4 // 3], ends


def inside(text: str, level: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, int]]:
    """The layers that ``text`` encodes, with each character's start and end in it, and the
    number of escapes within escapes that were opened for each."""
    if level >= LEVELS and (x := fully_unescaped(text)):
        yield *x, level + 1
    if level < LEVELS and "%" in text and (x := unescaped(text, PERCENT, 3)):
        yield *x, level + 1
    if level < LEVELS and ("\\u" in text or "\\x" in text) and (x := unescaped(text, ESCAPE, 0)):
        yield *x, level + 1
    for x in decoded(text):
        yield *x, 0
    raw = text.encode("latin-1", "replace")
    for start, end in compressed(raw):
        for piece in pieces(raw, start):
            yield piece.decode("latin-1"), np.broadcast_to(start, len(piece)), np.broadcast_to(end, len(piece)), 0


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets that stand openly in the text, and all, encoded ones included; each
    list in order of start and kind."""
    base = sorted(scan(text))
    spans, seen, work = set(base), set(), [(inside(text, 0), None, None)]
    while work:
        layers, starts, ends = work[-1]
        inner, begin, end, level = next(layers, (None,) * 4)
        if inner is None:
            work.pop()
        elif inner:
            if starts is not None:
                begin, end = starts[begin], ends[end - 1]
            place = hashlib.sha256(inner.encode("utf-8", "surrogatepass")).digest(), int(begin[0]), int(end[-1])
            if place not in seen:
                seen.add(place)
                spans |= {(int(begin[a]), kind, int(end[b - 1])) for a, kind, b in scan(inner)}
                work.append((inside(inner, level), begin, end))
    return base, sorted(spans)


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def add_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the numbers of open secrets (``n_assign, n_access, n_hex``), the
    SHA-256 of their list (``base_sha256``) and the list of all secrets, encoded ones
    included (``spans``): ``kind:start:end``, comma-joined. Null texts count as empty.
    Columns of these names are replaced."""

    def make():
        def one(value: str) -> tuple:
            base, spans = find_secrets(value)
            kinds = [k for _, k, _ in base]
            return (*(kinds.count(k) for k in range(3)), hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(spans))

        return one

    return add_by_text(docs, text, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, text: str = "text", n_chars: str = "n_chars", mark: str = "[secret]") -> DataFrame:
    """``docs`` with all secrets, encoded ones included, replaced by ``mark``, and
    ``n_chars`` set to the new length where a text changed. Null texts stay null."""

    @F.pandas_udf("string")
    def cleaned(texts):
        out = []
        for t in texts:
            spans = find_secrets(t)[1] if isinstance(t, str) else ()
            if spans:
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [t[at:start], mark]
                    at = max(at, end)
                t = "".join([*parts, t[at:]])
            out.append(t)
        return texts.__class__(out, dtype=object)

    new = docs.withColumn("_clean", cleaned.asNondeterministic()(F.col(f"`{text}`")))
    same = F.col("_clean").eqNullSafe(F.col(f"`{text}`"))
    columns = {text: F.col("_clean"), n_chars: F.when(same, F.col(f"`{n_chars}`")).otherwise(F.length("_clean")).cast(docs.schema[n_chars].dataType)}
    return new.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    return add_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select(*columns)
