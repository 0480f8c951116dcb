"""Feature encoding with MLlib: indexers, one-hot encoders and assemblers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


def index_categories(columns: Sequence[str], suffix: str = "_index", handle_invalid: str = "keep") -> StringIndexer:
    """Multi-column string indexer: most frequent value 0, ties alphabetical.

    With ``handle_invalid='keep'`` values unseen at fit time get one extra index.
    """
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot(columns: Sequence[str], suffix: str = "_vec", drop_last: bool = True) -> OneHotEncoder:
    """Index columns to sparse vectors; the last category is dropped by default."""
    return OneHotEncoder(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
                         dropLast=drop_last, handleInvalid="keep")


def assemble_features(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors, in order, into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep")


def decode_labels(model: StringIndexerModel, column: str = "prediction", output: str = "predictedLabel") -> IndexToString:
    """Turn a predicted index back into the label text it stands for."""
    return IndexToString(inputCol=column, outputCol=output, labels=model.labelsArray[0])


def split_columns_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(categorical, numeric) columns in table order: text is categorical, any number numeric."""
    categorical, numeric = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, StringType):
            categorical.append(f.name)
        elif isinstance(f.dataType, NumericType):
            numeric.append(f.name)
    return categorical, numeric


def auto_featurize(df: DataFrame, label: str, output: str = "features", keep_unseen: bool = True,
                   label_output: str = "label") -> Pipeline:
    """Pipeline: index the label, index and one-hot every text column, then numeric columns.

    Fit it on training rows only; with ``keep_unseen`` values met only later
    get their own slot instead of failing.
    """
    categorical, numeric = split_columns_by_type(df, exclude=[label])
    invalid = "keep" if keep_unseen else "error"
    label_indexer = StringIndexer(inputCol=label, outputCol=label_output, stringOrderType="frequencyDesc")
    stages = [label_indexer]
    if categorical:
        stages.append(index_categories(categorical, handle_invalid=invalid))
        encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in categorical],
                                outputCols=[f"{c}_vec" for c in categorical],
                                dropLast=True, handleInvalid="keep" if keep_unseen else "error")
        stages.append(encoder)
    stages.append(assemble_features([f"{c}_vec" for c in categorical] + numeric, output))
    return Pipeline(stages=stages)

