"""Bounded samples of labeled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labeled_sample(docs: DataFrame, labels: DataFrame, label_col: str, documents: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Texts and labels (``text``, ``label``) of ``documents`` labeled ids at most, picked by a hash of the id.

    The ids are picked from ``labels`` alone and sent to where the texts are, so no text is shuffled.  An id with several
    labels counts once for each.  Rows without an id, label or text are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    picked = known.orderBy(F.xxhash64("_id"), "_id", "label").limit(documents)
    return (docs.join(F.broadcast(picked), F.col(id_col) == F.col("_id"))
            .select(F.col(text_col).alias("text"), "label").dropna())
