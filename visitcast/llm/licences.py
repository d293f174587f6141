"""Which licences a text names or quotes, by a positional rare-word index.

The index keeps, for every text, the places of words that licence passages
use.  Each place implies where a passage would begin; places that agree on
that are evidence for it, rare words counting most.  A passage is found if
its key phrase stands there word for word and enough of its other words do,
though some may be altered, added or left out.  A licence's name is a
passage that is all key phrase.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.licence_texts import NAMED, PASSAGES, SHORT_NAMES
from visitcast.llm.storage import stored

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
#: A passage is found if its words there make up this share of its weight.
LEAST_SHARE = 0.6
#: Words may stand at least so many places from their own, as after a left-out "or".
MOST_SHIFT = 8
#: Shorter words are too common to be evidence.
LEAST_LETTERS = 5
#: The rarest words of a passage are its evidence; each takes one bit of a number.
MOST_EVIDENCE = 62


def normal(phrase: str) -> list[str]:
    return re.findall(WORD, phrase.lower())


#: Label, key phrase and passage, as words.
KNOWN = [(label, normal(key), normal(passage)) for label, key, passage in
         [(label, name, "") for label, name in NAMED + SHORT_NAMES] + PASSAGES]
KEYS = sorted({" ".join(key) for _, key, _ in KNOWN})


def evidence_words(passage: list[str]) -> list[tuple[int, str]]:
    return [(i, w) for i, w in enumerate(passage) if len(w) >= LEAST_LETTERS]


def word_index(docs: DataFrame, text: str) -> DataFrame:
    """Add ``n_words`` and ``postings``: place and word of everything that
    may be evidence, in order, and ``phrase``, the words from there on where a
    key phrase begins.  Null texts have no words.

    Lower-casing beyond ASCII changes no word's place, and no phrase of
    ``NAMED`` holds a letter that a non-ASCII capital turns into.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(1))
    openers = sorted({key[0] for _, key, _ in KNOWN})
    evidence = sorted({w for _, _, passage in KNOWN for _, w in evidence_words(passage)})
    longest = max(len(key) for _, key, _ in KNOWN)

    def posting(w: Column, i: Column) -> Column:
        ahead = F.concat(F.concat_ws(" ", w, *[F.get("_words", i + k) for k in range(1, longest)]), F.lit(" "))
        phrase = F.when(w.isin(openers), F.when(ahead.rlike(f"^({'|'.join(KEYS)}) "), ahead))
        return F.when(w.isin(sorted({*openers, *evidence})), F.struct(i.alias("place"), w.alias("word"), phrase.alias("phrase")))

    return (docs.withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("postings", F.filter(F.transform("_words", posting), lambda p: p.isNotNull() & (p["word"].isin(evidence) | p["phrase"].isNotNull())))
            .drop("_words"))


def word_weights(index: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each evidence word over all texts; there
    are no more of them than the passages have."""
    holding = index.select(F.explode(F.array_distinct(F.transform("postings", lambda p: p["word"]))).alias("word")).groupBy("word").count()
    counts, total = {r["word"]: r["count"] for r in holding.collect()}, index.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-3 for _, _, passage in KNOWN for _, w in evidence_words(passage)}


def found_passages(index: DataFrame, row: str) -> DataFrame:
    """``label`` and ``share`` of every passage found in each row.

    Places are sorted into two overlapping rows of bins by the beginning they
    imply, so that all within ``MOST_SHIFT`` of each other share one.  A bin
    only keeps which words it has, however often they occur.
    """
    spark, weights = index.sparkSession, word_weights(index)
    places, passages = [], []
    for number, (label, key, passage) in enumerate(KNOWN):
        begin = next((i for i in range(len(passage)) if passage[i:i + len(key)] == key), 0)
        places.append((key[0], " ".join(key) + " ", number, begin, 1))
        rarest = sorted(evidence_words(passage), key=lambda e: -weights[e[1]])[:MOST_EVIDENCE]
        places += [(w, None, number, i, 2 << bit) for bit, (i, w) in enumerate(rarest)]
        passages.append((number, label, [(2 << bit, weights[w]) for bit, (_, w) in enumerate(rarest)]))
    places = spark.createDataFrame(places, "word string, key string, passage int, at int, bit bigint")
    passages = spark.createDataFrame(passages, "passage int, label string, evidence array<struct<bit: bigint, weight: double>>")
    start, width = F.col("place") - F.col("at"), 2 * MOST_SHIFT
    bins = F.array(F.floor(start / width) * 2, F.floor((start + MOST_SHIFT) / width) * 2 + 1)
    # Both tables are as small as the list of passages.
    seen = (index.where(F.exists("postings", lambda p: p["phrase"].isNotNull())).select(row, F.inline("postings"))
            .join(F.broadcast(places), "word").where(F.col("key").isNull() | F.coalesce(F.startswith("phrase", "key"), F.lit(False)))
            .select(row, "passage", "bit", F.explode(bins).alias("bin")).groupBy(row, "passage", "bin").agg(F.bit_or("bit").alias("bits"))
            .where(F.col("bits").bitwiseAND(F.lit(1)) == 1).join(F.broadcast(passages), "passage"))
    weight = lambda counts: F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.when(counts(e), e["weight"]).otherwise(0.0))
    share = weight(lambda e: F.col("bits").bitwiseAND(e["bit"]) != 0) / weight(lambda e: F.lit(True))
    return seen.select(row, "label", F.when(F.size("evidence") == 0, 1.0).otherwise(share).alias("share")).where(F.col("share") >= LEAST_SHARE)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Scan every text for licences; all other columns are kept.

    Adds ``n_words``; ``named_places``, first words of all places where a
    phrase of ``NAMED`` stands; ``named`` and ``licences``, the sorted
    distinct labels of those phrases, and of all passages and names; and
    ``licence_score``, the highest share of a passage found (0: none, 1: also
    for a name).  Null, empty and repeated texts are scanned like any other.
    ``docs`` should hold the text and few other columns: the index is stored,
    without the text.  Existing columns of these names are replaced.
    """
    row = "_licence_row"
    index = stored(word_index(docs, text).drop(text).withColumn(row, F.monotonically_increasing_id()), "licence-words")
    found = found_passages(index, row).groupBy(row).agg(F.sort_array(F.collect_set("label")).alias("_labels"), F.max("share").alias("_share"))
    stands = lambda phrase: lambda p: F.coalesce(F.startswith(p["phrase"], F.lit(phrase + " ")), F.lit(False))
    places = F.filter("postings", lambda p: F.coalesce(p["phrase"].rlike(f"^({'|'.join(phrase for _, phrase in NAMED)}) "), F.lit(False)))
    named = F.array(*[F.when(F.exists("postings", stands(phrase)), label) for label, phrase in NAMED])
    return (index.withColumn("named_places", F.transform(places, lambda p: p["place"]))
            .withColumn("named", F.sort_array(F.array_distinct(F.filter(named, F.isnotnull)))).drop("postings", "licences", "licence_score")
            .join(found, row, "left").withColumn("licences", F.coalesce("_labels", F.array().cast("array<string>")))
            .withColumn("licence_score", F.coalesce("_share", F.lit(0.0))).drop(row, "_labels", "_share"))
