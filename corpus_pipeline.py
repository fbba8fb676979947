"""From raw documents to tokens for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it leaves, with
the same columns; the last returns tokens instead of text.  ``run`` writes every
stage's result to the shared folder before the next one reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.llm.bpe import Tokenizer, read_ranks
from ratecard.llm.jobs import GOOD_QUALITY, read
from ratecard.llm.line_dedup import drop_repeated_lines
from ratecard.llm.mixing import mix_documents
from ratecard.llm.near_duplicates import near_duplicate_groups
from ratecard.llm.quality import quality_scorer, train_quality_model
from ratecard.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the classifier, fitted to ``labels``, rejects."""
    model = train_quality_model(docs, read(spark, folder, "labels"))
    return docs.where(quality_scorer(model)("text") >= GOOD_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has; ``n_chars`` follows the text.

    A document that has no words left after that was a copy and goes.
    """
    kept = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("row.text").rlike(r"[^\x20\x09-\x0D]")).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with at least 80 % of their shingles in common.

    Rows that share an id count as one document and stay or go together.
    """
    copies = near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 and so on."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    tokens = Tokenizer(spark, read_ranks()).encode("text")
    return docs.withColumn("tokens", tokens).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
