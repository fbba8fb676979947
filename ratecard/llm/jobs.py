"""The corpus operations applied to the tables of a folder, with summary columns.

Each job takes (spark, folder) and reads ``<folder>/<table>.parquet``.  Results
have one row per document or query; texts, tokens and fingerprints are reported
as digests, so that they can be compared between runs and systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.llm.bpe import Tokenizer, read_ranks
from ratecard.llm.fingerprints import fingerprint_edits
from ratecard.llm.importance import draw_alike
from ratecard.llm.language_model import score_texts
from ratecard.llm.line_dedup import drop_repeated_lines
from ratecard.llm.manifest import fold_proof, merkle_proofs, proof_hash, row_hash
from ratecard.llm.mixing import n_words, plan_mix, with_shards
from ratecard.llm.near_duplicates import near_duplicate_groups
from ratecard.llm.nearest import nearest_neighbours
from ratecard.llm.quality import quality_scorer, train_quality_model
from ratecard.llm.sharding import assign_shards
from ratecard.llm.simhash import simhash_groups
from ratecard.session import materialize

GOOD_QUALITY = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(folds: int) -> Column:
    """True for the documents that no model may learn from: fold 2 of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"), percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    size = n_words("row.text")
    return with_shards(docs, plan_mix(docs)).select(
        "row.doc_id", size.alias("size"), "source_size", "target", (size * F.size("shards")).alias("taken"), "row.source", "shards"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, folder, "labels").where(~held_out(4)))
    scored = docs.select("doc_id", held_out(4).alias("held_out"), quality_scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and what is left of it."""
    kept = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("row.text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the tokens, and report digests of both."""
    tokenizer = Tokenizer(spark, read_ranks())
    encoded = read(spark, folder, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to 24 shards with the same number of rows, but for one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(materialize(docs, "document-sizes"), "doc_id").select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit that replaces half of the text."""
    found = fingerprint_edits(read(spark, folder, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, learn=~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in four bits or fewer."""
    return simhash_groups(read(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents whose wording is most like that of the benchmark."""
    return draw_alike(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def verify_documents(docs: DataFrame, copied_text: str) -> DataFrame:
    """Prove every document against the manifest of all, with the text that a copy has of it.

    ``copied_text`` names the column with that text.  ``verified`` tells whether the
    copy's row leads to the manifest's root; ``folded_root`` is where it leads.
    """
    leaf = lambda text: row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("key"), leaf("text").alias("leaf"), F.struct("doc_id", leaf(copied_text).alias("found")).alias("row")
    )
    proven = merkle_proofs(materialize(leaves, "document-leaves")).withColumn("folded_root", fold_proof(F.col("row.found"), F.col("proof")))
    return proven.select(
        "row.doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root", F.expr("folded_root = root").alias("verified")
    )
