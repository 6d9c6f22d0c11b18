"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and works on all of them.
All stages but the last return the columns of `documents` (doc_id, text, lang,
source, n_chars); between stages the table is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm import near_duplicates, packing, quality, repeats, toxicity, word_bpe
from examflow.llm.storage import prepare, stored

# Passages are cut from this many words on, or repeats.LENGTH bytes where words are long or not parted by spaces.
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones among them, doesn't find toxic."""
    prepare(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, whether or not its doc_id is null or repeated."""
    prepare(spark)
    # Stored, so that a row has the same key in every read.
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = classes.filter("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand elsewhere too; a text may end up empty."""
    prepare(spark)
    cut = repeats.remove_repeats(docs, words=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, repeats.as_text(F.col("kept"))).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents (doc_id, piece, length, packed token ids) with their places in training sequences."""
    prepare(spark)
    pieces = word_bpe.token_pieces(F.col("text"), SEQUENCE_TOKENS, END_OF_TEXT)
    cut = docs.select("doc_id", F.posexplode(pieces).alias("piece", "token_ids"))
    return packing.pack(cut.withColumn("length", (F.octet_length("token_ids") / 4).cast("long")), "length", SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
