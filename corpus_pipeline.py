"""From raw documents to the token ids of a training mix.

Each stage is a function of Spark, the documents that the stage before has kept
and the data folder.  ``run`` stores every stage's result on shared storage and reads
it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import bpe, jaccard, language, mixing, secrets, tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives documents without a language the one their text is in.

    Drops documents without any text to read: null, blank, or no letter at all.
    """
    model = language.fit_languages(docs, docs["lang"].isNotNull())
    if model is None:  # no document has a language to learn from
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    return (found.where(found["lang_pred"] != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its 5-word sequences."""
    return jaccard.keep_one_of_each(docs, words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by the name of their kind."""
    return secrets.redact_secrets(docs, secrets.ranks_path()).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its share of the words."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, token_ids`` of each document in the mix."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
