"""One text per document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import Workspace


def one_text_per_id(texts: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``texts`` (an id and a text) with one row for each id that isn't null.

    Of rows that share an id, the one with the greatest text stays.  Rows without an id
    can't be told apart and all stay.  Texts are only moved for ids that do repeat.
    """
    repeated = space.save(texts.groupBy(id_col).count().where(f"count > 1 and {id_col} is not null").select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return texts
    chosen = texts.join(repeated, id_col, "left_semi").groupBy(id_col).agg(F.max(text_col).alias(text_col))
    return space.save(texts.join(repeated, id_col, "left_anti").unionByName(chosen), "texts")
