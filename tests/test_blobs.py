"""Image headers, header stripping and duplicate files."""

import hashlib
import os
from tally.plans import images
from tests.compare import assert_same_rows, duck

# Made-up header bytes for the test (not complete images).
HEADERS = {
    "png": ("89504E470D0A1A0A0000000D494844520000000300000002", ("PNG", 3, 2)),
    "gif": ("47494638396105000400", ("GIF", 5, 4)),
    "bmp": ("424D0000000000000000000000002800000007000000FAFFFFFF", ("BMP", 7, 6)),
    "jpg": ("FFD8FFE000040000FFC0000B080008000901011100", ("JPEG", 9, 8)),
    "txt": ("6E6F7065", (None, None, None)),
    "png_cut": ("89504E470D0A1A0A0000000D4948", (None, None, None)),
    "jpg_cut": ("FFD8FFE00004", (None, None, None)),
    "jpg_far": ("FFD8" + "FFE00004AAAA" * 100 + "FFC0000B080008000901011100", ("JPEG", 9, 8)),
    "empty": ("", (None, None, None)),
    "bmp_neg_width": ("424D000000000000000000000000280000000FFFFFFF06000000", ("BMP", -241, 6)),
}


def blob_df(spark):
    return spark.createDataFrame(
        [(k, bytearray.fromhex(h), len(h) // 2) for k, (h, _) in HEADERS.items()],
        "path string, content binary, length long",
    )


def test_jpeg_with_thousands_of_segments(spark):
    from tally.functions.images import with_image_header

    frame = b"\xff\xc0\x00\x11\x08" + (480).to_bytes(2, "big") + (640).to_bytes(2, "big") + b"rest"
    rows = [(n, bytearray(b"\xff\xd8" + b"\xff\xe1\x00\x02" * n + frame)) for n in (0, 1, 63, 64, 65, 1500, 3000)]
    rows.append((-1, bytearray(b"\xff\xd8" + b"\xff\xe1\x00\x02" * 2000)))
    got = with_image_header(spark.createDataFrame(rows, "n int, content binary"))
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    sizes = {r["n"]: (r["format"], r["width"], r["height"]) for r in got.drop("content").collect()}
    assert sizes == {n: ("JPEG", 640, 480) if n >= 0 else (None, None, None) for n, _ in rows}


def test_archive_keeps_each_image_once(spark, out_dir):
    from tally.operators.archive import archive_images

    rows = [(k, bytearray.fromhex(h)) for k, (h, _) in HEADERS.items()] + [(f"copy {i}.txt", bytearray.fromhex(HEADERS["png"][0])) for i in range(20)]
    files = spark.createDataFrame([(*r, None, "x") for r in rows] + [("gone", None, None, "y")], "path string, content binary, stored_path int, name string").repartition(4)
    listed = []
    for run in ("a", "b"):
        archive_images(files, f"{out_dir}/kept", f"{out_dir}/{run}")
        listed.append({r["path"]: r["stored_path"] for r in spark.read.parquet(f"{out_dir}/{run}").collect()})
        state = {f: (os.stat(f"{out_dir}/kept/{f}").st_mtime_ns, open(f"{out_dir}/kept/{f}", "rb").read()) for f in os.listdir(f"{out_dir}/kept") if f[0] != "."}
        first = state if run == "a" else first
    endings = {"PNG": ".png", "GIF": ".gif", "BMP": ".bmp", "JPEG": ".jpg"}
    forms = {k: f for k, (_, (f, _, _)) in HEADERS.items()}
    want = {p: hashlib.sha256(c).hexdigest() + endings[forms.get(p, "PNG")] if forms.get(p, "PNG") else None for p, c in rows} | {"gone": None}
    assert listed == [want, want] and state == first
    assert {f: c for f, (_, c) in state.items()} == {want[p]: bytes(c) for p, c in rows if want[p]}


def test_archive_over_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert_same_rows(images.archived_images(spark, tables), duck(tables), images.ARCHIVED_IMAGES_SQL)
