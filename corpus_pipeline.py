"""Turn the raw documents into training sequences.

``STAGES`` are applied in order; each is written to the shared folder as
Parquet and read back as the next one's documents, so a lost executor never
repeats a finished stage.  All but the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.llm import credentials, mixing, packing, quality, setjoin
from velotrack.llm.corpus import ACCEPTED_SCORE, tokenizer_file
from velotrack.llm.stored import written
from velotrack.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).filter(F.col("quality_score") >= ACCEPTED_SCORE).drop("quality_score")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = setjoin.similar_groups(docs).groupBy("doc_id").agg(F.max("component_id").alias("highest"))
    # A doc_id may stand for several texts; it stays if one of them is no copy.
    copies = groups.filter("highest < doc_id").select("doc_id")
    return setjoin.without_repeats(docs).join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped."""
    found = credentials.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    changed = F.size("secret_spans") > 0
    return found.withColumn("text", F.col("masked_text")).withColumn(
        "n_chars", F.when(changed, F.length("masked_text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their target weights."""
    return mixing.emit_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all tokens into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
