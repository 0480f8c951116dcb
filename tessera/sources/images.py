"""Folder-per-class image collections through Spark's ``image`` data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The class folder and file stem of an image path: .../<Class>/<stem>.<ext>
FOLDER_PATTERN = r"([^/]+)/[^/]+$"
STEM_PATTERN = r"([^/]+)\.[^./]+$"


def scan_labelled_images(spark: SparkSession, root: str, exclude_folders: tuple[str, ...] = ()) -> DataFrame:
    """Decode every image below ``root``; the label is the lower-cased folder name.

    One recursive scan reads all class folders at once (no per-folder union);
    undecodable files are dropped by the reader.
    """
    images = (spark.read.format("image").option("dropInvalid", True)
              .option("recursiveFileLookup", True).load(root))
    origin = F.col("image.origin")
    folder = F.regexp_extract(origin, FOLDER_PATTERN, 1)
    out = images.select(
        origin.alias("origin"),
        F.lower(folder).alias("image_label"),
        F.regexp_extract(origin, STEM_PATTERN, 1).alias("stem"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )
    if exclude_folders:
        out = out.where(~folder.isin(list(exclude_folders)))
    return out
