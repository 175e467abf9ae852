"""Quality rules: counts that show junk, and how much a text reads like trusted documents.

Hashed single words and word pairs are counted in all documents and in the trusted ones. Both sets
of counts, smoothed, are multinomials over the hash buckets. A text's score is the mean log-likelihood
ratio of its words and pairs, trusted against all, so it doesn't depend on length. Texts score near
0 where they use what everyone uses, and well below where they use what trusted documents avoid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
WORDS_IN_WINDOW = 8
BUCKETS = 1 << 16


def pairs(hashes: str, apart: int = 1) -> Column:
    """A hash of each element of an array column with the one ``apart`` places after it.

    The last elements have none after them and are hashed alone, which equals no hash of two.
    """
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))


def repeated_places(windows: Column) -> Column:
    """How many words lie in windows of ``WORDS_IN_WINDOW`` words whose hash occurs twice or more.

    Sorts the windows by hash, keeps those equal to a neighbour, and adds up what each covers beyond
    the one before it.
    """
    def starts(ordered: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(ordered, 1, F.size(ordered) - 1))
        after = F.slice(ordered, 2, F.size(ordered))
        near = F.arrays_zip(ordered.alias("own"), before.alias("before"), after.alias("after"))
        twice = F.filter(near, lambda x: F.coalesce(x["own"]["h"] == x["before"]["h"], F.lit(False))
                         | F.coalesce(x["own"]["h"] == x["after"]["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["own"]["i"]))

    def cover(seen: Column, start: Column) -> Column:
        end = start + WORDS_IN_WINDOW
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(start, seen["end"])).alias("n"))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.flatten(F.transform(F.array(ordered), starts))
    return F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover, lambda seen: seen["n"])


def with_hashes(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``words`` and ``pairs``, a hash for each word of the text and for each with the next (the last, alone)."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE + "+", -1), lambda w: w != "")
    return df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).withColumn("pairs", pairs("words"))


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds to ``df`` (as ``with_hashes`` makes it) the counts that the rules use.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, those of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in windows of eight words
    that occur twice or more.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("lines", lines).withColumn("fours", pairs("pairs", 2)).withColumn("windows", pairs("fours", 4))
    return df.select(
        *[c for c in df.columns if c not in ("lines", "fours", "windows")], F.size("words").cast("long").alias("n_words"),
        (F.length(body) - F.regexp_count(body, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(repeated_places(F.col("windows"))).cast("long").alias("n_repeat_words"))


def likelihood_ratios(df: DataFrame, trusted: Column, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: by bucket, the log of its share in trusted rows over its share in all rows.

    ``df`` has ``words`` and ``pairs``. The trusted counts start from one word a bucket, dealt as in all rows, so
    ratios are near 0 where there is little to go by, and all 0 with no trusted row.
    """
    grams = df.select(trusted.alias("good"), F.explode(F.concat("words", "pairs")).alias("h"))
    counts = grams.groupBy(F.pmod("h", F.lit(buckets)).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("every"), F.count_if("good").alias("good"))
    dense = df.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left") \
        .select("bucket", (F.coalesce("every", F.lit(0)) + 1).alias("every"), F.coalesce("good", F.lit(0)).alias("good"))
    listed = dense.agg(F.sort_array(F.collect_list(F.struct("bucket", "every", "good"))).alias("b"),
                       F.sum("every").alias("every"), F.sum("good").alias("good"))

    def ratio(x: Column) -> Column:
        share = x["every"] / F.col("every")
        return F.log((x["good"] + share * buckets) / (F.col("good") + buckets) / share)

    return listed.select(F.transform("b", ratio).alias("ratios"))


def score(ratios: Column, buckets: int = BUCKETS) -> Column:
    """Mean log-likelihood ratio of the ``words`` and ``pairs`` of a row; 0 without words."""
    def add(total: Column, h: Column) -> Column:
        return total + F.get(ratios, F.pmod(h, F.lit(buckets)).cast("int"))

    total = F.aggregate("pairs", F.aggregate("words", F.lit(0.0), add), add)
    return F.when(F.size("words") > 0, total / (2 * F.size("words"))).otherwise(F.lit(0.0))


def quality(df: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least: float = -0.15,
            most_trusted: int = 50_000, buckets: int = BUCKETS) -> DataFrame:
    """The counts of each text, ``score``, ``base_failed`` and ``kept``.

    ``trusted`` lists keys of documents to resemble; of more than ``most_trusted``, a random sample of that many is
    used, which bounds what is broadcast. ``base_failed`` marks texts under 20 words and those with over 30% of
    their words in repeated windows; of the others, a text is kept if it scores ``least`` or more. Repeated rows are
    judged alike, and keys in ``trusted`` that are null or have no document are ignored.
    """
    docs = with_hashes(df.select(key, text), text)
    good = trusted.select(F.col(key).alias("good_key")).filter(F.col("good_key").isNotNull()).distinct() \
        .orderBy(F.xxhash64("good_key"), "good_key").limit(most_trusted)
    marked = with_hashes(df.select(key, text).join(F.broadcast(good), F.col(key) == F.col("good_key"), "left"), text)
    ratios = likelihood_ratios(marked, F.col("good_key").isNotNull(), buckets)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_counts(docs, text).withColumn("ratios", ratios.scalar()).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        score(F.col("ratios"), buckets).alias("score")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, with those labelled as good for the trusted ones."""
    trusted = read_table(spark, root, "labels").filter(F.col("quality") == 1)
    return quality(read_table(spark, root, "documents"), trusted)
