"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_landed

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents with every column."""
    return read_landed(spark, data_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` is many times faster than ``translate`` and gives the same result
    for texts without upper-case letters beyond A-Z, so only those take the slow way.
    """
    other_upper = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    plain = (F.octet_length(text) == F.char_length(text)) | ~other_upper
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def whole_row(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, so that added columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` with a new text and, where present, its length in ``n_chars``."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
