"""From raw documents to packed training sequences, stage by stage.

Every stage reads the Parquet table its predecessor wrote, so a lost executor or a restart never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.llm.mixture import repeat_documents
from tablewright.llm.near_copies import one_of_each
from tablewright.llm.packing import pack_documents
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.toxicity import toxic_column, train_grades
from tablewright.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, by a model fitted on the labelled ones."""
    model = train_grades(docs, read_table(spark, sf_dir, "labels"), "toxic")
    return docs.where(~toxic_column(model)["toxic"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return one_of_each(docs, width=5, percent=80)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; ``n_chars`` follows the text."""
    found = remove_repeats(docs)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(own.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeats", drop_repeats),
          ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns where each piece lies in the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
