"""Encoding texts as token ids inside tasks.

Byte-level BPE never merges across the end of a word, so a text can be encoded piece
by piece, and natural text repeats its pieces. ``Encoder`` has the tokenizers library
encode each new piece once and remembers its ids, which gives the ids of the whole
text at several times the speed of encoding it in one go. Texts that hold one of the
vocabulary's added tokens, and tokenizers of other kinds, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from types import ModuleType

import numpy as np

#: Unicode's White_Space characters, as the tokenizer's own split pattern sees them.
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: White space with the letters and digits after it, or else with all up to the next.
PIECES = re.compile(rf"[{WHITE}]*[^\W_]+|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: Pieces that a worker process remembers before it starts afresh, about 80 MB.
REMEMBERED = 350_000

#: Byte-level vocabularies write printable Latin-1 characters as they are, and the
#: other bytes as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
WRITTEN = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text, which tasks receive in place of its path."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of whole texts, as ``encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = json.loads(tokenizer_json)
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        split, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.by_piece = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not parts.get("normalizer")
        if self.by_piece:
            merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
            self.words = BPE(model["vocab"], merges, cache_capacity=0)
        self.known: dict[str, bytes] = {}

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return np.zeros(0, "<u4")
        if not self.by_piece or any(a in text for a in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        pieces = PIECES.findall(text)
        new = set(pieces).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set(pieces)
            self.learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")

    def learn(self, pieces: set[str]) -> None:
        # A word with at most one space before it is one unit of the model.
        words = [p for p in pieces if (p[1:] if p[0] == " " else p).isalpha()]
        rest = list(pieces.difference(words))
        for p in words:
            written = p.encode().decode("latin-1").translate(WRITTEN)
            self.known[p] = array("I", [t.id for t in self.words.tokenize(written)]).tobytes()
        for i in range(0, len(rest), 4096):
            part = rest[i : i + 4096]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(part, found, strict=True))


def worker_encoder(tokenizer_json: str) -> Encoder:
    """The worker process's encoder for a tokenizer. Task functions arrive by value, so
    this module's own variables wouldn't last from one task to the next."""
    held = sys.modules.setdefault("_tally_encoders", ModuleType("_tally_encoders"))
    if getattr(held, "source", None) != tokenizer_json:
        held.source, held.encoder = tokenizer_json, Encoder(tokenizer_json)
    return held.encoder
