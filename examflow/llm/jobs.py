"""The corpus operators applied to the tables of an input folder.

Every job takes (spark, folder), reads whole tables and returns one row per
document, page, conversation or vector.  Long outputs (texts, ids, archives)
are reported by their digests and lengths, so two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm import byte_bpe, chat, concatenation, embeddings, filter_audit, near_duplicates, packing, quality, repeats, sharding, toxicity, warc, word_bpe
from examflow.llm.columns import text_or_empty
from examflow.llm.storage import prepare, shared_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE ids and of the bytes they decode to."""
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations by the instruct template and report what reads back from the output."""
    out = chat.format_conversations(turns)
    back = chat.read_turns(F.col("formatted"))
    lines = F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = out.select("conv_id", "valid_order", "formatted", lines.alias("lines"), chat.learnt_text(F.col("segments")).alias("learnt"))
    return read.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The word, symbol and repetition counts of each document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    base = [quality.FEW_WORDS, quality.REPETITIVE]
    further = [rule for rule in quality.order_rules(docs) if rule not in base]
    text = text_or_empty(F.col("text"))
    # What is reported is measured for every text; the cascade measures the rest of those that come that far.
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = docs.select("doc_id", text.alias("text"), *[quality.MEASURES[name](text).alias(name) for name in reported])
    known = {name: F.col(name) for name in reported}
    return measured.select(
        "doc_id",
        *reported,
        (~quality.passes(F.col("text"), base, known)).alias("base_failed"),
        quality.passes(F.col("text"), [*base, *further], known).alias("kept"),
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Write the documents to shards by key and report each one's place there, and its shard if there were one more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = sharding.shuffle_into_shards(docs, "doc_id", size, shards)
    path = shared_path(spark, "shards")
    sharding.write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.encode(text_or_empty(F.col("text")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives and report what the archives hold."""
    path = shared_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    read = warc.read_archives(spark, path)
    return read.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id; models never learn from their labels."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier fitted to the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise every document and pack its pieces into sequences of at most `capacity` ids."""
    docs = _table(spark, folder, "documents")
    cut = docs.select("doc_id", F.posexplode(word_bpe.token_pieces(F.col("text"), capacity, end_id)).alias("piece", "ids"))
    items = cut.select(
        "doc_id",
        "piece",
        (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.pack(items, "length", capacity)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors with equal labels."""
    return embeddings.link_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and the one document that it keeps."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every 400-byte string found twice is removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def concatenated_documents(spark: SparkSession, folder: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise every document and cut the stream of all ids into sequences of `length`."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = concatenation.cut_into_sequences(docs, "text", length, end_id)
    return cut.select("doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"), F.col("document_ids").alias("doc_tokens"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order, and which labelled documents go with it.

    A: fewer than 50 words; B: under 65 distinct words in 100; C: over 5 capitals
    A to Z in 100 characters; D: a character of tables or markup; E: the text of
    an earlier document.
    """
    text = text_or_empty(F.col("text"))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    worded = docs.withColumn("words", F.regexp_extract_all("text", F.lit(quality.WORD), F.lit(0)))
    measured = worded.select(
        "doc_id",
        "part",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.length("text").alias("n_chars"),
        F.col("text").rlike(r"[#$%&*|]").alias("marked"),
        F.sha2("text", 256).alias("digest"),
    )
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("marked"),
        "E": F.col("repeated"),
    }
    labelled = filter_audit.repeats_earlier(measured, "doc_id", "digest").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(labelled, F.col("part"), fails, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
