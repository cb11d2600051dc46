"""The corpus operators applied to whole tables, with production parameters.

Each query takes ``(spark, tables_dir)`` and returns one row for every document, page
or query vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm import (fingerprints, jaccard_join, knn, language, manifest, mixing, near_duplicates, personal_data, pieces,
                           repeated_passages, url_filter, warc, whitening)
from stratalog.sources.tables import read_table


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates (five-word shingles, similarity 0.8)."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"), shingle=5, threshold=0.8)
    return classes.select("doc_id", "class_id", "is_first")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one document in four is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    profiles = language.learn_profiles(documents.where("not held_out"))
    # The label isn't handed to the prediction.
    judged = language.identify_languages(documents.select("doc_id", "text", "held_out"), profiles)
    return judged.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def vector_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return knn.top_k_join(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), block=["net/", "example.com/de/"],
                                 allow=["example.net/en/", "org/fr/"])


def subword_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces with a tenth of the merges skipped, and whether they give its text back."""
    model = pieces.load_model(pieces.model_path())
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # The decoder gets a digest to compare with, not the text.
    encoded = pieces.encode_documents(documents, model, dropout=0.1).select("doc_id", "pieces", F.md5("text").alias("digest"))
    return pieces.decode_documents(encoded, model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        F.md5("decoded").eqNullSafe(F.col("digest")).alias("lossless"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: numbers by format, a digest of their places, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["is_base"])
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, personal_data.FORMATS),
                        F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and report what reading them back yields."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half corpus lengths takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited form and its likeness to the next document."""
    found = fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened coordinates along the eight main components."""
    white = whitening.whiten_vectors(read_table(spark, tables_dir, "embeddings"), components=8, scale=1024, shift=100_000)
    both = F.arrays_zip("whitened", "explained")
    return white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(both).alias("at", "one")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of texts that share 85% of their four-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, checked after changing one document in five.

    The change only turns A-Z into lower case, so documents without capital letters still verify.
    """
    documents = read_table(spark, tables_dir, "documents")
    others = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = documents.select("doc_id", "source", manifest.row_hash(*others, "text").alias("leaf"),
                              F.when(is_changed, manifest.row_hash(*others, lower)).alias("changed"))
    return manifest.merkle_proofs(leaves, source="source", order=["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        manifest.folded_root(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
