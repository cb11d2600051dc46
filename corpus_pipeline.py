"""Turn raw documents into a training mix of subword pieces.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last
return the columns of ``documents``. :func:`run` writes every stage's result and starts
the next one from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalog.llm import language, mixing, near_duplicates, personal_data, pieces
from stratalog.llm.tables import work_table
from stratalog.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=5, threshold=0.8)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their share of the mix."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_epochs=2)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with a tenth of the merges skipped."""
    model = pieces.load_model(pieces.model_path())
    return pieces.encode_documents(docs, model, dropout=0.1).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
