"""Image header probing with built-in binary expressions.

Formats are recognised by their leading bytes; offsets are 1-based:

* PNG (89 50 4E 47 0D 0A 1A 0A): width and height big-endian 32-bit at 17 and 21.
* GIF (``GIF87a`` or ``GIF89a``): little-endian 16-bit at 7 and 9.
* BMP (``BM``): little-endian signed 32-bit at 19 and 23; the height is taken
  as its absolute value (negative heights mark top-down bitmaps), the width as
  written.
* JPEG (FF D8): segments are walked from byte 3, each a marker FF xx followed by
  a big-endian 16-bit length that counts itself. At the first frame marker
  C0, C1 or C2 the height is the 16-bit value at marker+5 and the width at marker+7.

Anything else, and any header cut short, gives null format, width and height.
Only the header bytes are touched, never the pixel data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes of each recognised format, in hex.
PNG_SIGNATURE = "89504E470D0A1A0A"
GIF87_SIGNATURE = "474946383761"  # GIF87a
GIF89_SIGNATURE = "474946383961"  # GIF89a
BMP_SIGNATURE = "424D"  # BM
JPEG_SIGNATURE = "FFD8"
JPEG_FRAME_MARKERS = (0xC0, 0xC1, 0xC2)

_INT_MAX = 2_147_483_647


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _hex_at(content: Column, pos, n: int) -> Column:
    return F.hex(F.substring(content, pos, n))


def _has(content: Column, last_pos) -> Column:
    """True when the blob is long enough to hold byte ``last_pos``."""
    return F.length(content) >= last_pos


def be_uint(content: Column, pos, n: int) -> Column:
    """Unsigned big-endian integer of ``n`` bytes at ``pos``, as a long."""
    return F.conv(_hex_at(content, pos, n), 16, 10).cast("long")


def le_uint(content: Column, pos, n: int) -> Column:
    """Unsigned little-endian integer of ``n`` bytes at ``pos``, as a long."""
    h = _hex_at(content, pos, n)
    swapped = F.concat(*[F.substring(h, 2 * (n - 1 - k) + 1, 2) for k in range(n)])
    return F.conv(swapped, 16, 10).cast("long")


def _as_int(v: Column) -> Column:
    return F.when((v <= _INT_MAX) & (v >= -_INT_MAX - 1), v.cast("int"))


def _jpeg_walk(content: Column) -> Column:
    """Walk a JPEG's segments to its frame marker, however many there are.

    Returns struct(status, pos, height, width) with status 1 = frame found and
    2 = not a readable header. A segment has at least four bytes, so a blob holds
    length / 4 of them at most. The walk is made of rounds of the square root of
    that many steps; once the status is set, the remaining rounds are skipped.
    """
    length = F.length(content)
    init = F.struct(
        F.lit(0).alias("status"),
        F.lit(3).cast("long").alias("pos"),
        F.lit(None).cast("long").alias("height"),
        F.lit(None).cast("long").alias("width"),
    )

    def step(acc, _):
        pos = acc["pos"]
        marker = be_uint(content, pos + 1, 1)
        is_ff = be_uint(content, pos, 1) == 0xFF
        is_frame = marker.isin(*JPEG_FRAME_MARKERS)
        seg_len = be_uint(content, pos + 2, 2)
        found = F.struct(
            F.lit(1).alias("status"),
            pos.alias("pos"),
            be_uint(content, pos + 5, 2).alias("height"),
            be_uint(content, pos + 7, 2).alias("width"),
        )
        failed = F.struct(
            F.lit(2).alias("status"),
            pos.alias("pos"),
            F.lit(None).cast("long").alias("height"),
            F.lit(None).cast("long").alias("width"),
        )
        advanced = F.struct(
            F.lit(0).alias("status"),
            (pos + 2 + seg_len).alias("pos"),
            F.lit(None).cast("long").alias("height"),
            F.lit(None).cast("long").alias("width"),
        )
        return (
            F.when(acc["status"] != 0, acc)
            .when(~_has(content, pos + 1) | ~is_ff, failed)
            .when(is_frame, F.when(_has(content, pos + 8), found).otherwise(failed))
            .when(~_has(content, pos + 3) | (seg_len < 2), failed)
            .otherwise(advanced)
        )

    steps = F.sequence(F.lit(0), F.ceil(F.sqrt(length / 4)).cast("int"))
    return F.aggregate(steps, init, lambda acc, _: F.when(acc["status"] != 0, acc).otherwise(F.aggregate(steps, acc, step)))


def image_format(content: Column | str) -> Column:
    """'PNG', 'GIF', 'BMP', 'JPEG' or null, by the leading bytes."""
    c = _col(content)
    head = F.hex(F.substring(c, 1, 8))
    return (
        F.when(head.startswith(PNG_SIGNATURE), F.lit("PNG"))
        .when(head.startswith(GIF87_SIGNATURE) | head.startswith(GIF89_SIGNATURE), F.lit("GIF"))
        .when(head.startswith(BMP_SIGNATURE), F.lit("BMP"))
        .when(head.startswith(JPEG_SIGNATURE), F.lit("JPEG"))
    )


def with_image_header(df, content: str = "content"):
    """Add ``format``, ``width`` and ``height`` (int) read from the header bytes.

    Staged in projections so each step reads stored columns: the format and the
    JPEG walk are computed once per row.
    """
    c = F.col(content)
    staged = df.withColumn("_kind", image_format(c)).withColumn(
        "_jpeg", F.when(F.col("_kind") == "JPEG", _jpeg_walk(c))
    )
    bmp_w = le_uint(c, 19, 4)
    bmp_w_signed = F.when(bmp_w >= 2_147_483_648, bmp_w - 4_294_967_296).otherwise(bmp_w)
    bmp_h = le_uint(c, 23, 4)
    bmp_h_signed = F.when(bmp_h >= 2_147_483_648, bmp_h - 4_294_967_296).otherwise(bmp_h)
    kind = F.col("_kind")
    width = (
        F.when((kind == "PNG") & _has(c, 24), be_uint(c, 17, 4))
        .when((kind == "GIF") & _has(c, 10), le_uint(c, 7, 2))
        .when((kind == "BMP") & _has(c, 26), bmp_w_signed)
        .when(kind == "JPEG", F.col("_jpeg.width"))
    )
    height = (
        F.when((kind == "PNG") & _has(c, 24), be_uint(c, 21, 4))
        .when((kind == "GIF") & _has(c, 10), le_uint(c, 9, 2))
        .when((kind == "BMP") & _has(c, 26), F.abs(bmp_h_signed))
        .when(kind == "JPEG", F.col("_jpeg.height"))
    )
    sized = staged.withColumn("_w", _as_int(width)).withColumn("_h", _as_int(height))
    # A header counts only when both sizes were read and fit an int.
    readable = F.col("_w").isNotNull() & F.col("_h").isNotNull()
    return (
        sized.withColumn("format", F.when(readable, kind))
        .withColumn("width", F.when(readable, F.col("_w")))
        .withColumn("height", F.when(readable, F.col("_h")))
        .drop("_kind", "_jpeg", "_w", "_h")
    )
