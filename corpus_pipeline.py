"""From raw documents to packed training sequences, in five stages.

Each stage gets what its predecessor kept and stored.  All but the last
return the columns of ``documents``.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm import decontaminate, language, near_duplicates, packing, queries, tokens, toxicity
from visitcast.llm.storage import stored


#: A text stays if its words are this sure of a learned language each, in
#: mixtures too.  Encoded texts and most in a language not learned lie below.
LEAST_KNOWN = 0.75


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no learned language: null texts, texts without
    letters, unlearned languages and encoded data.

    Texts that mix learned languages stay, and so do all documents if none has
    a language to learn from, or if there is only one.
    """
    languages, *model = language.learn(docs, "doc_id", "lang")
    if not languages:
        return docs
    found = language.identifier(languages, *model)(F.col("text"))
    return docs.where(found["known"] >= LEAST_KNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.  Null and empty
    texts count as texts without any known word, and all documents stay if
    none has a label to learn from."""
    model = toxicity.learn(docs, queries.read(spark, source_dir, "labels"), "doc_id", "toxic")
    return docs.where(toxicity.scorer(model)(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the lowest by id.

    Rows are told apart by a number of their own, as ids may be null or
    repeated.  The numbers are stored, so that they stay the same in every use.
    """
    row = "_row" + "_" * max(map(len, docs.columns))
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.select(row, "text"), row).join(rows.select(row, "doc_id"), row)
    lowest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.groupBy("component_id").agg(lowest.alias("lowest")).select(f"lowest.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


#: Benchmark passages of fewer words stand in clean documents too.
LEAST_PASSAGE = 3


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage of ``LEAST_PASSAGE``
    words or more.  Null and empty texts stay."""
    overlaps = decontaminate.benchmark_overlaps(queries.read(spark, source_dir, "benchmark"))
    return docs.where(~F.exists(overlaps(F.col("text")), lambda found: found["n_words"] >= LEAST_PASSAGE))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4,096 tokens.
    Null and empty texts are an end token; an empty table has no pieces."""
    return packing.pack(docs, tokens.encoder(queries.tokenizer_file("word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = queries.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
