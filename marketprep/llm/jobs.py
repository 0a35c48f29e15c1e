"""The document jobs: each takes (spark, folder) and returns a table of results for that folder's tables."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm import (contamination, divergence, fill_in_middle, jaccard, language, licenses, neighbours, packing, passages, pseudonyms, shards, toxicity,
                            transducer)
from marketprep.llm.batches import keep_rows
from marketprep.llm.store import stored
from marketprep.sources.tables import read_table, table_path


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return read_table(spark, table_path(root, name), [*columns])


def bucket(parts: int) -> F.Column:
    """A document's place among so many parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    return contamination.contamination_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard of near equal bytes and a slot in it for every document."""
    docs = table(spark, root, "documents", "doc_id", "text").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shards.shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those in three of four parts."""
    docs = table(spark, root, "documents", "doc_id", "text", "lang")
    model = language.learn_languages(docs.where(bucket(4) != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (bucket(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return pack_documents(spark, table(spark, root, "documents"), root)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    vectors = neighbours.quantised(table(spark, root, "embeddings", "vec_id", "embedding"))
    found = neighbours.top_partners(vectors, vectors.where(F.col("id") % 50 == 0), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by keyed pseudonyms."""
    docs = table(spark, root, "documents", "doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret of ``spark.marketprep.pseudonymKey``; without one, a new key that only this session has."""
    given = spark.conf.get("spark.marketprep.pseudonymKey", None)
    if given is None:
        given = token_hex(32)
        spark.conf.set("spark.marketprep.pseudonymKey", given)
    return given.encode()


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of all documents."""
    return licenses.find_licenses(table(spark, root, "documents", "doc_id", "text"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two of three parts."""
    docs = table(spark, root, "documents", "doc_id", "text")
    labels = table(spark, root, "labels", "doc_id", "toxic").where(bucket(3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", (bucket(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under links of nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(table(spark, root, "documents", "doc_id", "text"), shingle=3, percent=90)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is recognised: those without text or without letters."""
    model = language.learn_languages(docs)
    return keep_rows(docs, "text", lambda held, text: language.identify_languages(held, model, text), f"lang_pred <> '{language.UNKNOWN}'")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; of repeated rows one stays."""
    groups = jaccard.near_duplicates(docs)
    first = groups.where("doc_id = component_id or component_id is null").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences."""
    cut = packing.token_pieces(docs.select("doc_id", "text"), packing.default_tokenizer())
    pieces = stored(cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*"), "pieces")
    return packing.pack(pieces, ["doc_id", "piece"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    kept = passages.remove_repeated_passages(table(spark, root, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words depart from those of the other sources in its language, and which terms it overuses."""
    return divergence.audit_sources(table(spark, root, "documents", "text", "lang", "source"))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents rearranged for learning to fill in the middle, and of the texts restored from them."""
    made = fill_in_middle.fill_in_middle(table(spark, root, "documents", "doc_id", "text"))
    cut = F.col("cut")
    return made.select("doc_id", "n", "form", cut[0].alias("prefix_chars"), (cut[1] - cut[0]).alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the tokens of all documents, and of the texts decoded from them."""
    ranks = transducer.default_ranks()
    encoded = transducer.encode_texts(table(spark, root, "documents", "doc_id", "text"), ranks)
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "token_ids")
    return transducer.decode_tokens(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
