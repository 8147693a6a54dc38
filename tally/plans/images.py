"""Table-level queries over binary-file listings (``image_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import blobs
from tally.operators.archive import archive_images
from tally.plans.tables import image_files
from tally.plans.workspace import scratch

# DuckDB statements stating the same results over the ``image_files`` table.
STRIPPED_BLOBS_SQL = "SELECT path, CASE WHEN length <= 2 THEN ''::BLOB ELSE content[3:] END AS content FROM image_files"

DUPLICATE_FILES_SQL = """
SELECT path, original FROM (
  SELECT path, min(path) OVER (PARTITION BY content) AS original FROM image_files)
WHERE path <> original
"""


# Header fields from the hex text of the content; b(p) is the byte at 1-based p.
# DuckDB may evaluate every CASE branch, so reads past the end must give NULL.
_HEX = "hex(content)"


def _b(p: str) -> str:
    return f"TRY_CAST('0x' || substr(h, 2 * ({p}) - 1, 2) AS BIGINT)"


def _be16(p: str) -> str:
    return f"TRY_CAST('0x' || substr(h, 2 * ({p}) - 1, 4) AS BIGINT)"


def _le(p: int, n: int) -> str:
    return " + ".join(f"{_b(str(p + k))} * {256 ** k}" for k in range(n))


IMAGE_CATALOG_SQL = f"""
WITH RECURSIVE f AS (SELECT path, {_HEX} AS h, octet_length(content) AS n FROM image_files),
walk(path, pos, status) AS (
  SELECT path, 3::BIGINT, 0 FROM f WHERE substr(h, 1, 4) = 'FFD8'
  UNION ALL
  SELECT w.path,
         CASE WHEN w.pos + 1 > f.n OR {_b('w.pos')} <> 255 THEN w.pos
              WHEN {_b('w.pos + 1')} IN (192, 193, 194) THEN w.pos
              WHEN w.pos + 3 > f.n OR {_be16('w.pos + 2')} < 2 THEN w.pos
              ELSE w.pos + 2 + {_be16('w.pos + 2')} END,
         CASE WHEN w.pos + 1 > f.n OR {_b('w.pos')} <> 255 THEN 2
              WHEN {_b('w.pos + 1')} IN (192, 193, 194) THEN CASE WHEN w.pos + 8 <= f.n THEN 1 ELSE 2 END
              WHEN w.pos + 3 > f.n OR {_be16('w.pos + 2')} < 2 THEN 2
              ELSE 0 END
  FROM walk w JOIN f USING (path) WHERE w.status = 0),
jpeg AS (
  SELECT w.path, {_be16('w.pos + 7')} AS width, {_be16('w.pos + 5')} AS height
  FROM walk w JOIN f USING (path) WHERE w.status = 1),
dims AS (
  SELECT f.path,
    CASE WHEN substr(h, 1, 16) = '89504E470D0A1A0A' THEN 'PNG'
         WHEN substr(h, 1, 12) IN ('474946383761', '474946383961') THEN 'GIF'
         WHEN substr(h, 1, 4) = '424D' THEN 'BMP'
         WHEN substr(h, 1, 4) = 'FFD8' THEN 'JPEG' END AS kind,
    CASE WHEN substr(h, 1, 16) = '89504E470D0A1A0A' AND n >= 24 THEN TRY_CAST('0x' || substr(h, 33, 8) AS BIGINT)
         WHEN substr(h, 1, 12) IN ('474946383761', '474946383961') AND n >= 10 THEN {_le(7, 2)}
         WHEN substr(h, 1, 4) = '424D' AND n >= 26
              THEN ({_le(19, 4)}) - CASE WHEN {_b('22')} >= 128 THEN 4294967296 ELSE 0 END
         WHEN substr(h, 1, 4) = 'FFD8' THEN jpeg.width END AS width,
    CASE WHEN substr(h, 1, 16) = '89504E470D0A1A0A' AND n >= 24 THEN TRY_CAST('0x' || substr(h, 41, 8) AS BIGINT)
         WHEN substr(h, 1, 12) IN ('474946383761', '474946383961') AND n >= 10 THEN {_le(9, 2)}
         WHEN substr(h, 1, 4) = '424D' AND n >= 26
              THEN abs(({_le(23, 4)}) - CASE WHEN {_b('26')} >= 128 THEN 4294967296 ELSE 0 END)
         WHEN substr(h, 1, 4) = 'FFD8' THEN jpeg.height END AS height
  FROM f LEFT JOIN jpeg USING (path)),
ok AS (
  SELECT path, kind, width, height,
         width IS NOT NULL AND height IS NOT NULL
           AND width BETWEEN -2147483648 AND 2147483647 AND height BETWEEN -2147483648 AND 2147483647 AS readable
  FROM dims)
SELECT path,
       CASE WHEN readable THEN kind END AS format,
       CASE WHEN readable THEN width::INTEGER END AS width,
       CASE WHEN readable THEN height::INTEGER END AS height
FROM ok
"""

IMAGE_FORMAT_SUMMARY_SQL = f"""
SELECT c.format, count(*)::BIGINT AS files, sum(i.length)::BIGINT AS bytes
FROM ({IMAGE_CATALOG_SQL}) c JOIN image_files i USING (path) GROUP BY c.format
"""

ARCHIVED_IMAGES_SQL = f"""
SELECT c.path, sha256(i.content) || CASE c.format WHEN 'PNG' THEN '.png' WHEN 'GIF' THEN '.gif' WHEN 'BMP' THEN '.bmp' WHEN 'JPEG' THEN '.jpg' END
         AS stored_path
FROM ({IMAGE_CATALOG_SQL}) c JOIN image_files i USING (path)
"""


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format, width and height of every file."""
    return blobs.image_catalog(image_files(spark, tables_dir))


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per detected format."""
    return blobs.format_summary(image_files(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes equal those of a file with a smaller path."""
    return blobs.duplicate_files(image_files(spark, tables_dir))


def stripped_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's content without its first two bytes."""
    return blobs.strip_prefix(image_files(spark, tables_dir), n=2)


def archived_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where an archive that keeps each distinct image once has every file. The second run,
    which finds them all there, gives the list."""
    archive = scratch(spark, "image-archive")
    for listing in ("first", "again"):
        archive_images(image_files(spark, tables_dir), f"{archive}/images", f"{archive}/{listing}")
    return spark.read.parquet(f"{archive}/again")
