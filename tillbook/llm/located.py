"""Locators: the file and row that hold a document.

Decisions about documents are made on narrow rows that carry a locator
instead of the text, and are joined back by it.  Unlike doc_id, a locator is
never null or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize

LOCATOR = "_locator"
TYPE = "struct<file: string, row: long>"
_ROW_BY_ROW = {"Relation", "LogicalRelation", "Project", "Filter", "SubqueryAlias"}


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if it holds each row of some files at most once, else a copy of it written to the shared folder.

    Rows that a plan repeats, for example by exploding a list, would share a locator.
    """
    plan = docs._jdf.queryExecution().analyzed().toString()
    if {line.lstrip(" :+-").split(" ")[0] for line in plan.splitlines()} <= _ROW_BY_ROW and "explode" not in plan:
        try:
            docs.select("_metadata.row_index")
            return docs
        except AnalysisException:
            pass
    return materialize(docs)


def with_locator(docs: DataFrame, name: str = LOCATOR) -> DataFrame:
    """The rows of a :func:`stored` table with their locator in the column ``name``."""
    return docs.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias(name))


def unused_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` begins with."""
    name = LOCATOR
    while any(c.lower().startswith(name) for c in docs.columns):
        name = f"_{name}"
    return name


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a :func:`stored` table whose locator isn't in the column ``locator`` of ``dropped``."""
    name = unused_name(docs)
    gone = dropped.select(F.col("locator").alias(name))
    return with_locator(docs, name).join(gone, name, "left_anti").select(*[f"`{c}`" for c in docs.columns])
