"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns what the next one gets as ``docs``; all but the last return
the columns of the table ``documents``. ``run`` applies them to that table and writes each result to the
shared checkpoint folder, so a lost executor costs at most part of one stage.

Null texts leave with the first stage. Nulls elsewhere, repeated rows and additional columns do no harm; the
latter are dropped. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.langid import UNKNOWN, identify, learn
from quarry.llm.mixing import repeat_rows
from quarry.llm.neardups import near_duplicates
from quarry.llm.packing import pack_texts, tokenizer_path
from quarry.llm.scans import written
from quarry.llm.secrets import find_secrets, redact
from quarry.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in no language, those without a letter, and fills in languages that are missing."""
    docs = docs.select(*COLUMNS)
    network = learn(docs)
    if network is None:  # no document has a language to learn from
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify(docs.withColumn("body", F.col("text")), network, text="body")
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near duplicates. Of rows with equal id and text, one stays."""
    docs = docs.select(*COLUMNS)
    # One pair of keys that are never null serves the join and the window, so texts are shuffled once.
    own = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("own")
    kept = near_duplicates(docs).filter("kept").select(own, "digest")
    digest = F.unhex(F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    nth = F.row_number().over(Window.partitionBy("own", "digest").orderBy("source"))
    return docs.select("*", own, digest.alias("digest")).join(kept, ["own", "digest"], "left_semi") \
        .withColumn("nth", nth).filter("nth = 1").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces each secret in a text by a mark; no document goes."""
    found = find_secrets(docs.select(*COLUMNS))
    clean = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.withColumn("text", clean) \
        .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of small sources, at most twice, towards equal weights; every document stays."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    return repeat_rows(docs.select(*COLUMNS, (words + 1).cast("long").alias("tokens"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 4096 tokens."""
    return pack_texts(docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
