"""The operators applied to whole stored tables, with production settings.

Every query is a function of the session and the folder that holds the
tables, and returns one row for each document or page unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitcast.llm import (byte_pairs, decontaminate, fingerprints, language, licences, near_duplicates, packing,
                           reversed_search, shards, token_files, tokens, toxicity, url_rules)
from visitcast.llm.order import slice_bounds, slice_of
from visitcast.llm.storage import new_path

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
SHARDS = 8


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read(spark, source_dir, "pages").select("page_id", "url"), rules).drop("url")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards whose row counts differ
    by one at most."""
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text_bytes()) + 1).cast("long").alias("size"), F.crc32(text_bytes()).alias("text_crc32"))
    placed = shards.shuffled_shards(docs, "doc_id", SHARDS, ties=("text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document by id; after the last
    comes the first.  Each slice of ids also gets the first document of the
    next slice that has any, so no other exchange is needed."""
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    bounds = slice_bounds(docs, "_key")
    own, crc = slice_of(F.col("_key"), bounds), F.crc32(text_bytes())
    found = docs.groupBy(own.alias("slice")).agg(F.min(F.struct("_key", crc.alias("crc"))).alias("first")).collect()
    firsts = {r["slice"]: r["first"] for r in sorted(found)}
    before = dict(zip(firsts, [*list(firsts)[-1:], *firsts]))

    def of_slice(values: dict[int, int]) -> Column:
        numbers = ",".join(str(values.get(i, 0)) for i in range(len(bounds) + 1))
        return F.get(F.split(F.lit(numbers), ",").cast("array<bigint>"), own)

    is_first = ((F.col("_key") == of_slice({i: r["_key"] for i, r in firsts.items()}))
                & (crc == of_slice({i: r["crc"] for i, r in firsts.items()})))
    copies = F.array(F.struct(own.cast("long").alias("slice"), F.lit(0).alias("copy")),
                     F.when(is_first, F.struct(of_slice(before).alias("slice"), F.lit(1).alias("copy"))))
    order = Window.partitionBy("_at.slice").orderBy("_at.copy", "_key", crc)
    return (docs.withColumn("_at", F.explode(F.filter(copies, F.isnotnull)))
            .withColumn("next_text", F.lead(F.coalesce("text", F.lit(""))).over(order))
            .where(F.col("_at.copy") == 0).drop("_at", "_key"))


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose last
    quarter is replaced by the beginning of the next document; and how alike
    the fingerprints of document, edited text and next document are."""
    docs = with_next_text(read(spark, source_dir, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    return (docs.withColumn("n_chars", F.char_length(text).cast("long")).withColumn("edited", edited)
            .withColumn("a", fingerprints.fingerprint(text)).withColumn("b", fingerprints.fingerprint(F.col("edited")))
            .withColumn("c", fingerprints.fingerprint(F.col("next_text")))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    fingerprints.as_text(F.col("a")).alias("fingerprint"),
                    fingerprints.as_text(F.col("b")).alias("edited_fingerprint"),
                    fingerprints.likeness(F.col("a"), F.col("b")).alias("near_edited"),
                    fingerprints.likeness(F.col("a"), F.col("c")).alias("near_next")))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.scan(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.size("named_places").cast("long").alias("n_base"),
                        F.array_min("named_places").cast("long").alias("first_word"),
                        F.array_max("named_places").cast("long").alias("last_word"),
                        F.array_join("named", ",").alias("base_labels"), F.array_join("licences", ",").alias("labels"),
                        F.col("licence_score").alias("score"))


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is set aside for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    return toxicity.learn(docs, labels.where(~held_out(5, 0)), "doc_id", "toxic")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled documents
    outside the held-out fifth."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    score = toxicity.scorer(toxicity_model(docs, read(spark, source_dir, "labels")))
    return (docs.select("doc_id", held_out(5, 0).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out third."""
    docs = read(spark, source_dir, "documents").select("doc_id", "lang", "text")
    identify = language.identifier(*language.learn(docs.where(~held_out(3, 1)), "doc_id", "lang"))
    return (docs.select("doc_id", held_out(3, 1).alias("held_out"), identify(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each benchmark passage in each document that has any."""
    overlaps = decontaminate.benchmark_overlaps(read(spark, source_dir, "benchmark"))
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.explode(overlaps(F.col("text"))).alias("found")).select("doc_id", "found.*")


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on shingles of four
    words, and whether the document is the one that stays."""
    found = near_duplicates.near_duplicates(read(spark, source_dir, "documents"), words=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to files and report from these where
    each document's ids begin, how many they are, and their checksum."""
    path = new_path(spark, "token-files")
    token_files.write_tokens(read(spark, source_dir, "documents"), path, tokens.encoder(tokenizer_file("byte_bpe_50k.json")))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 4,096 tokens."""
    packed = packing.pack(read(spark, source_dir, "documents"), tokens.encoder(tokenizer_file("word_bpe_49k.json")))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def byte_pair_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with checksums of
    its ids and of the bytes they decode to."""
    encode, decode = byte_pairs.codec(tokenizer_file("byte_bpe_50k.tiktoken"))
    # Spark would otherwise encode once for the ids and again for decoding them.
    docs = read(spark, source_dir, "documents").select("doc_id", encode.asNondeterministic()("text").alias("ids"))
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spelled.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reversed_search.search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
