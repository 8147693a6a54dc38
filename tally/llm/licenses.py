"""Finding licence statements by how well known wordings help to compress a text.

Blocks of a document that speak of licences, copyright or warranty are compressed
with zstandard on their own and once more with each template as a raw dictionary.
The same is done with windows of about the template's length around each cue, since a
short statement saves little of a long block. The more a template shortens one of them,
the more of its wording it holds, so the templates are tried in that order. A word-by-word comparison then confirms or
rejects each: most of the template's words must stand in the block in order, and no
word that tells licences apart may differ.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.columns import rows_of
from tally.llm.license_texts import TELLING, TEMPLATES

#: A template must shorten the block, a line or a window by this share to be compared word by word.
REDUCTION = 0.2
#: Share of the template's words that must stand in the block.
AGREEMENT = 0.9
#: Cues at most this many characters apart belong to one block, which reaches as far around them.
REACH = 400

#: Wordings of fewer words must stand within one sentence.
SHORT = 5

CUES = ("licen", "copyright", "warrant", "permission", "permitted", "free software", "public domain", "gpl")
CUE = re.compile("|".join(CUES), re.IGNORECASE)
SENTENCE_END = re.compile(r"[.!?]\s")
WORD = re.compile(r"[A-Za-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*")


def windows(block: str, cues: list[int], size: int) -> set[str]:
    """Stretches of twice ``size`` characters that hold a cue. They overlap so far that any
    statement of about ``size`` characters lies in one as a whole."""
    step = max(size // 2, 1)
    return {block[i * step : i * step + 2 * size] for i in {i for c in cues for i in range(max(0, (c - 2 * size) // step + 1), c // step + 1)}}


class Scanner:
    """Finds licence statements in texts; made once in each task."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES, telling: frozenset[str] = TELLING):
        import zstandard as zstd

        self.telling = telling
        self.plain = zstd.ZstdCompressor(level=3)
        self.frame = len(self.plain.compress(b""))  # bytes that any compressed text takes
        self.templates = []
        for name, wordings in templates.items():
            for wording in wordings:
                known = zstd.ZstdCompressionDict(wording.lower().encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
                self.templates.append((name, [w.lower() for w in WORD.findall(wording)], len(wording), zstd.ZstdCompressor(level=3, dict_data=known)))

    def blocks(self, text: str):
        """Stretches of the text around cues, from one line's start to another's end
        where a line ends within reach."""
        low = text.lower()
        if not any(c in low for c in CUES):
            return
        start = end = None
        for m in [*CUE.finditer(text), None]:
            if start is not None and (m is None or m.start() > end + REACH):
                a, b = max(0, start - REACH), min(len(text), end + REACH)
                yield a, b
                start = None
            if m is not None:
                start, end = (m.start() if start is None else start), m.end()

    def find(self, text: str) -> list[tuple]:
        """``(licence, start, end, reduction, agreement, differences)`` of each statement.
        A stretch counts for one licence only, the one it agrees with most."""
        found: list[tuple] = []
        for a, b in self.blocks(text):
            spots = [(m.start() + a, m.end() + a, m[0].lower()) for m in WORD.finditer(text[a:b])]
            words = [w for _, _, w in spots]
            block = text[a:b].lower()
            lines = {x for x in block.split("\n") if CUE.search(x)}
            cues = [m.start() for m in CUE.finditer(block)]
            alone: dict[str, int] = {}
            ranked = []
            for name, wording, size, packer in self.templates:
                reduction = 0.0
                for x in {block, *lines, *windows(block, cues, size)}:
                    if x not in alone:
                        alone[x] = max(len(self.plain.compress(x.encode())) - self.frame, 1)
                    reduction = max(reduction, 1 - (len(packer.compress(x.encode())) - self.frame) / alone[x])
                if reduction >= REDUCTION:
                    ranked.append((reduction, name, wording))
            for reduction, name, wording in sorted(ranked, key=lambda x: (-x[0], x[1], -len(x[2]))):
                # A few words in a row say nothing if a sentence ends between them.
                short = len(wording) < SHORT
                found += [
                    (name, *x[:2], reduction, *x[2:])
                    for x in self.confirm(wording, words, spots)
                    if not (short and SENTENCE_END.search(text, x[0], x[1]))
                ]
        best: list[tuple] = []
        for x in sorted(found, key=lambda x: (-(x[2] - x[1]) * x[4], -x[3], x[0])):
            if all(x[2] <= y[1] or x[1] >= y[2] for y in best):
                best.append(x)
        return sorted(best, key=lambda x: x[1])

    def confirm(self, wording: list[str], words: list[str], spots: list[tuple]):
        """Places where ``words`` hold the wording, with its share and the differences.

        The longest match in a stretch is compared first, then what lies left and right
        of it. Long texts are searched in stretches that overlap by more than a statement."""
        step = max(2 * len(wording), 100)
        parts = [(i, min(i + 2 * step, len(words))) for i in range(0, max(len(words) - step, 1), step)]
        matcher = SequenceMatcher(None, "", "", autojunk=False)
        while parts:
            first, last = parts.pop()
            if last - first < AGREEMENT * len(wording):
                continue
            part = words[first:last]
            matcher.set_seqs(wording, part)
            anchor = matcher.find_longest_match()
            if anchor.size < min(3, len(wording)):
                continue
            low = max(0, anchor.b - anchor.a - len(wording) // 8)
            high = min(len(part), anchor.b - anchor.a + len(wording) + len(wording) // 8)
            matcher.set_seq2(part[low:high])
            same = [m for m in matcher.get_matching_blocks() if m.size]
            begin, end = low + same[0].b, low + same[-1].b + same[-1].size
            matcher.set_seq2(part[begin:end])
            changes = [(wording[i:j], part[begin:end][k:m]) for kind, i, j, k, m in matcher.get_opcodes() if kind != "equal"]
            agreement = sum(m.size for m in matcher.get_matching_blocks()) / len(wording)
            differing = {w for old, new in changes for w in (*old, *new)}
            if agreement >= AGREEMENT and not any(w in self.telling or w[0].isdigit() for w in differing):
                told = "; ".join(f"{' '.join(old)} > {' '.join(new)}" for old, new in changes)
                yield spots[first + begin][0], spots[first + end - 1][1], agreement, told
            parts += [(first, first + anchor.b), (first + anchor.b + anchor.size, last)]


def find_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, list[str]] = TEMPLATES, telling: frozenset[str] = TELLING
) -> DataFrame:
    """``doc_id, license, start, end, reduction, agreement, differences``: the licence
    statements in each text, in code points. Texts without any, null ones among them,
    give no row; repeated documents give their rows each time.

    ``templates`` maps each licence's name to its wordings, and ``telling`` holds the words that
    tell these licences apart. Only text around words that speak of licences is searched."""

    def search(batches):
        scanner = Scanner(templates, telling)
        names = ("doc_id", "license", "start", "end", "reduction", "agreement", "differences")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.string())
        for batch in batches:
            rows = [(k, *x) for k, t in rows_of(batch) if t for x in scanner.find(t)]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    keyed = docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`"))
    return keyed.mapInArrow(search, "doc_id long, license string, start long, end long, reduction double, agreement double, differences string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
