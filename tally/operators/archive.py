"""Archiving images without copies.

Each image is kept once, under a name made from its content, so that copies under any
path and from any run end up in the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.images import with_image_header
from tally.sinks.blobs import write_blobs

EXTENSIONS = {"PNG": ".png", "GIF": ".gif", "BMP": ".bmp", "JPEG": ".jpg"}


def archive_images(files: DataFrame, archive: str, listing: str) -> None:
    """Store every image of ``files`` (``path, content``) in the folder ``archive`` and write
    the table ``path, stored_path`` to the new folder ``listing``.

    ``stored_path`` is the SHA-256 of the content with the extension of its format, whatever
    the path says; it is null for files that are no readable images, which aren't stored.
    What the archive holds already stays as it is. Contents are read once and never shuffled:
    tasks that meet copies of one image at the same moment write the same bytes to the same name.
    """
    extension = F.coalesce(*[F.when(F.col("format") == kind, ending) for kind, ending in EXTENSIONS.items()])
    named = with_image_header(files.select("path", "content"), "content").select(
        "path", "content", F.concat(F.sha2("content", 256), extension).alias("stored_path")
    )
    written = write_blobs(named, archive, name="stored_path", keep=["path"], replace=False)
    written.select("path", "stored_path").write.parquet(listing)
