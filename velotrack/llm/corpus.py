"""Jobs over the stored text, page and vector tables, each ``job(spark, data_dir)``."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.llm import (
    credentials, dialogue, languages, licences, manifest, maxent, mixing, packing, quality, setjoin, sketches, vectors, warc,
)
from velotrack.session import run_folder
from velotrack.sources.tables import read_table

ACCEPTED_SCORE = 0.3


def _fold(key: str = "doc_id") -> Column:
    """One of five folds a row belongs to, from its id."""
    return F.crc32(F.col(key).cast("string")) % 5


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five labelled folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(_fold() != 0)
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select(
        "doc_id", (_fold() == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text", "masked_text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secret_spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    scored = maxent.train_and_score(docs, _fold() != 1)
    return scored.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in a new shared folder and list the records read back."""
    folder = run_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85%."""
    return setjoin.similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = sketches.edited_fingerprints(read_table(spark, data_dir, "documents"), ranges)
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("fingerprint")).alias("fingerprint"),
        sketches.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that speak of licensing, with the licence family."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = languages.identify_languages(docs, languages.language_profiles(docs.filter(_fold() != 0)))
    return found.select("doc_id", (_fold() == 0).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("confidence").alias("score"))


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def audited_manifest(docs: DataFrame) -> DataFrame:
    """Merkle tree over all documents, and a check by proof of what was received of them.

    ``docs`` also holds ``received_text``.  Each row's digest is worked out again
    with that text and folded with its siblings; it is verified if that gives the root.
    """
    received = manifest.row_digest(*[F.col("received_text" if name == "text" else name) for name in MANIFEST_COLUMNS])
    tree = manifest.build_manifest(docs.withColumn("received", F.unhex(received)), MANIFEST_COLUMNS, "source", "doc_id", keep=("received",))
    rows = tree.rows.select(
        "doc_id", "leaf", "subroot", F.lit(tree.root).alias("root"),
        F.sha2(manifest.proof_text(F.col("path")), 256).alias("proof_sha256"),
        manifest.fold(F.lower(F.hex("received")), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What it took to repair each conversation; one of ``conversations`` without turns is sound and empty."""
    reports = dialogue.repair_reports(dialogue.repair_conversations(turns)).withColumnRenamed("conv_id", "_conv")
    ids = conversations.select("conv_id").distinct()
    found = ids.join(reports, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return found.fillna(0).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
