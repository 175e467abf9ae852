"""Jobs over ``word_reads``: eye-tracking reading times per word (0 means the word was skipped)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators.ordered import ordered_index
from quarry.reporting import report
from quarry.sources.tables import read_table, stored

#: Latin small letters that are a, e, i, o, u or y with accents, and these vowels, position by position.
FOLDED_VOWELS = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)])
                 if c.islower() and unicodedata.normalize("NFD", c)[0] in "aeiouy"} | {"ø": "o", "ı": "i"}
ACCENTED_VOWELS, BASE_VOWELS = "".join(FOLDED_VOWELS), "".join(FOLDED_VOWELS.values())
PUNCT_MARKS = ".,!?;:"


def words(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "word_reads", columns)


def syllable_estimate(word):
    """Maximal runs of vowels (a e i o u y, accents folded, case-blind), at least 1."""
    folded = F.translate(F.lower(word), ACCENTED_VOWELS, BASE_VOWELS)
    return F.greatest(F.regexp_count(folded, F.lit("[aeiouy]+")), F.lit(1))


def word_shape(df: DataFrame) -> DataFrame:
    """Shape features of each word: position, relative position, length, capital, trailing
    punctuation, digit and punctuation counts, syllables, and whether it is the sentence's last."""
    w = F.col("word")
    last = df.groupBy("text").agg(F.max("word_id").alias("_last"))
    out = df.join(last, "text", "left")
    return out.select(
        "datapoint_id", F.col("word_id").cast("int").alias("position"),
        (F.col("word_id") / F.size(split_words("text"))).alias("rel_position"),
        F.char_length(w).cast("int").alias("length"),
        F.coalesce(F.substring(w, 1, 1).rlike(r"^\p{Lu}"), F.lit(False)).alias("is_capital"),
        F.coalesce(w.rlike(r"[.,!?;:]$"), F.lit(False)).alias("trailing_punct"),
        F.regexp_count(w, F.lit(r"\p{Nd}")).cast("int").alias("n_digits"),
        F.regexp_count(w, F.lit(r"[.,!?;:]")).cast("int").alias("n_punct"),
        syllable_estimate(w).cast("int").alias("syllables"),
        (F.col("word_id") == F.col("_last")).alias("is_last"))


def word_shape_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-word shape features for reading-time models."""
    return word_shape(words(spark, root, ["datapoint_id", "text", "word_id", "word"]))


WORD_SHAPE_FEATURES_SQL = f"""
WITH l AS (SELECT text, max(word_id) AS mx FROM word_reads GROUP BY text)
SELECT datapoint_id, CAST(word_id AS INT) AS position,
       word_id / len(list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '')) AS rel_position,
       CAST(length(word) AS INT) AS length,
       regexp_matches(left(word, 1), '^\\p{{Lu}}') AS is_capital,
       regexp_matches(word, '[.,!?;:]$') AS trailing_punct,
       CAST(length(word) - length(regexp_replace(word, '\\p{{Nd}}', '', 'g')) AS INT) AS n_digits,
       CAST(length(word) - length(regexp_replace(word, '[.,!?;:]', '', 'g')) AS INT) AS n_punct,
       CAST(greatest(len(regexp_extract_all(translate(lower(word), '{ACCENTED_VOWELS}', '{BASE_VOWELS}'), '[aeiouy]+')), 1) AS INT) AS syllables,
       word_id = mx AS is_last
FROM word_reads JOIN l USING (text)"""


def zero_inflate(train: DataFrame, preds: DataFrame, group: str, target: str, pred: str) -> DataFrame:
    """Zero the predictions that fall below each group's z-quantile, where z is the mean over
    training groups of their share of zero targets (the skipped-word rate)."""
    z = train.groupBy(group).agg(F.avg((F.col(target) == 0).cast("double")).alias("s")).agg(F.avg("s")).first()[0] or 0.0
    q = preds.groupBy(group).agg(F.percentile(pred, z).alias("_q"))
    out = preds.join(q, group, "left")
    return out.withColumn(pred, F.when(F.col(pred) < F.col("_q"), F.lit(0.0)).otherwise(F.col(pred))).drop("_q")


def reading_zero_inflate(spark: SparkSession, root: str) -> DataFrame:
    """Zero-inflation of a length-based prediction (20 ms per character) per sentence."""
    data = words(spark, root, ["datapoint_id", "sentence_id", "word", "reading_ms"])
    train = data.filter(F.col("reading_ms").isNotNull())
    preds = data.select("datapoint_id", "sentence_id", (F.char_length("word") * 20.0).alias("reading_ms"))
    return zero_inflate(train, preds, "sentence_id", "reading_ms", "reading_ms").select("datapoint_id", "reading_ms")


READING_ZERO_INFLATE_SQL = """
WITH z AS (SELECT avg(s) AS z FROM (SELECT sentence_id, avg(CASE WHEN reading_ms = 0 THEN 1.0 ELSE 0.0 END) AS s
           FROM word_reads WHERE reading_ms IS NOT NULL GROUP BY 1)),
p AS (SELECT datapoint_id, sentence_id, length(word) * 20.0 AS pred FROM word_reads),
s AS (SELECT sentence_id, list_sort(list(pred)) AS l FROM p GROUP BY 1),
h AS (SELECT sentence_id, l, (len(l) - 1) * z AS h, CAST(floor((len(l) - 1) * z) AS BIGINT) AS lo FROM s, z),
q AS (SELECT sentence_id, l[lo + 1] + (h - lo) * (l[least(lo + 2, len(l))] - l[lo + 1]) AS q FROM h)
SELECT datapoint_id, CASE WHEN pred < q THEN 0.0 ELSE pred END AS reading_ms FROM p JOIN q USING (sentence_id)"""


def reading_time_regression(spark: SparkSession, root: str) -> DataFrame:
    """Reading time of every test word from word-shape features by ridge linear regression (the
    signal is mostly linear in length; trees overfit the participant noise); the held-out rows
    are whole participants, predictions pass through the zero-inflation step, and
    the job reports the composite score 100*(|r| + max(0, R^2))/2 on the held-out participants."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression
    from quarry.operators.metrics import regression_report
    from quarry.operators.models import group_holdout
    from quarry.reporting import report
    data = words(spark, root, ["datapoint_id", "participant_id", "sentence_id", "text", "word_id", "word", "reading_ms"])
    shape = word_shape(data)
    feats = ["position", "rel_position", "length", "is_capital", "trailing_punct", "n_digits", "n_punct", "syllables", "is_last"]
    rows = data.join(shape, "datapoint_id").withColumn(
        "features", array_to_vector(F.array(*[F.col(c).cast("double") for c in feats])))
    train = rows.filter(F.col("reading_ms").isNotNull())
    gbt = LinearRegression(featuresCol="features", labelCol="reading_ms", regParam=1.0, solver="normal")
    fit_part, held = train.filter(~group_holdout("participant_id")), train.filter(group_holdout("participant_id"))
    model = gbt.fit(fit_part)
    pred = zero_inflate(fit_part, model.transform(held).withColumn("pred", F.greatest(F.col("prediction"), F.lit(0.0))),
                        "sentence_id", "reading_ms", "pred")
    rep = regression_report(pred, "reading_ms", "pred")
    report("reading_time_regression", holdout_composite=rep["composite"], holdout_pearson=rep["pearson"], holdout_r2=rep["r2"])
    model = gbt.fit(train)
    test = model.transform(rows.filter(F.col("reading_ms").isNull())).withColumn("pred", F.greatest(F.col("prediction"), F.lit(0.0)))
    out = zero_inflate(train, test, "sentence_id", "reading_ms", "pred")
    return stored(out.select("datapoint_id", F.col("pred").alias("reading_ms")), "reading-times")


def character_vocabulary(df: DataFrame, text: str) -> DataFrame:
    """``letter`` and ``id``: the different characters of ``text`` in code-point order, from 1; 0 is for padding."""
    letters = df.select(text).distinct().select(F.explode(F.split(text, "")).alias("letter")).filter("letter != ''").distinct()
    return ordered_index(letters, [], ["letter"], name="id").select("letter", F.col("id").cast("int").alias("id"))


def encode_characters(df: DataFrame, text: str, vocabulary: DataFrame, width: int) -> DataFrame:
    """``df`` with ``char_ids``, the ids of the characters of ``text``, cut after ``width`` or padded with 0 to it, and
    ``n_chars``, how many are real. Characters outside the vocabulary are left out. Each different text is encoded once."""
    texts = df.select(text).distinct()
    places = texts.select(text, F.posexplode(F.split(text, "")).alias("at", "letter")).join(vocabulary, "letter")
    ids = places.groupBy(text).agg(F.array_sort(F.collect_list(F.struct("at", "id"))).alias("ids")) \
        .select(F.col(text).alias("_text"), F.slice(F.col("ids.id"), 1, width).alias("ids"))
    real = F.coalesce("ids", F.array().cast("array<int>"))
    return df.join(ids, F.col(text) == F.col("_text"), "left") \
        .withColumn("n_chars", F.size(real)).withColumn("char_ids", F.concat(real, F.array_repeat(F.lit(0), F.lit(width) - F.size(real)))).drop("_text", "ids")


def decode_characters(df: DataFrame, ids: str, vocabulary: DataFrame) -> DataFrame:
    """``df`` with ``text``, what the lists in ``ids`` spell; padding spells nothing. Each different list is decoded once."""
    places = df.select(ids).distinct().select(ids, F.posexplode(ids).alias("at", "id")).join(vocabulary, "id")
    texts = places.groupBy(F.col(ids).alias("_ids")).agg(F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("letters"))
    return df.join(texts, F.col(ids) == F.col("_ids"), "left").withColumn("text", F.array_join(F.coalesce(F.col("letters.letter"), F.array()), "")).drop("_ids", "letters")


def reading_sequences(spark: SparkSession, root: str, width: int = 47) -> DataFrame:
    """One row for each reading of a sentence, with the characters of its words as padded ids and their reading times.

    A participant's repeated readings of a word are numbered by ``datapoint_id``. The character vocabulary is kept as a table
    beside the result, and ``quarry.reporting`` names its files, so that ids can be decoded.
    """
    from quarry.reporting import report
    rows = words(spark, root, ["datapoint_id", "participant_id", "sentence_id", "word_id", "word", "reading_ms"])
    vocabulary = stored(character_vocabulary(rows, "word"), "reading-characters")
    report("reading_sequences", vocabulary=vocabulary.inputFiles())
    numbered = ordered_index(rows, ["participant_id", "sentence_id", "word_id"], ["datapoint_id"], name="reading_no")
    entry = F.struct("word_id", "char_ids", "n_chars", "reading_ms")
    return encode_characters(numbered, "word", vocabulary, width) \
        .groupBy("participant_id", "sentence_id", F.col("reading_no").cast("int").alias("reading_no")) \
        .agg(F.array_sort(F.collect_list(entry)).alias("words")) \
        .select("participant_id", "sentence_id", "reading_no", *[F.col(f"words.{c}").alias(c) for c in ("char_ids", "n_chars", "reading_ms")])


READING_SEQUENCES_SQL = """
WITH c AS (SELECT c, row_number() OVER (ORDER BY ord(c)) AS id FROM (SELECT DISTINCT unnest(regexp_extract_all(word, '(?s).')) AS c FROM word_reads)),
v AS (SELECT map_from_entries(list((c, CAST(id AS INT)))) AS ids FROM c),
w AS (SELECT *, list_transform(regexp_extract_all(word, '(?s).'), lambda x: ids[x])[:47] AS k,
             row_number() OVER (PARTITION BY participant_id, sentence_id, word_id ORDER BY datapoint_id) AS reading_no FROM word_reads, v)
SELECT participant_id, sentence_id, CAST(reading_no AS INT) AS reading_no,
       list(list_resize(k, 47, 0) ORDER BY word_id) AS char_ids, list(CAST(len(k) AS INT) ORDER BY word_id) AS n_chars,
       list(reading_ms ORDER BY word_id) AS reading_ms
FROM w GROUP BY ALL"""


def bare_word(word):
    """Lower case, without punctuation at the end unless the word is nothing else."""
    low = F.lower(word)
    return F.coalesce(F.nullif(F.regexp_replace(low, r"[.,!?;:]+$", ""), F.lit("")), low)


def word_surprisal(spark: SparkSession, root: str) -> DataFrame:
    """How often each word that was read occurs in the training comments, and its surprisal after the word before it, in bits.

    Probabilities come from pairs of neighbouring words, with one added to each count. The first word of a comment or
    sentence follows a start mark, the empty string. The perplexity over all words read is reported.
    """
    texts = read_table(spark, root, "comments", ["split", "comment_text"]).filter("split = 'train' and comment_text is not null")
    words = F.transform(split_words("comment_text"), bare_word)
    pairs = texts.select(words.alias("words")).select(F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))).alias("p"))
    follows = stored(pairs.select("p.before", "p.word").filter("word is not null").groupBy("before", "word").agg(F.count(F.lit(1)).alias("n_pair")), "word-pairs")
    frequency = follows.groupBy("word").agg(F.sum("n_pair").alias("n_word"))
    contexts = follows.groupBy("before").agg(F.sum("n_pair").alias("n_before"))
    distinct = frequency.count()
    read = read_table(spark, root, "word_reads", ["datapoint_id", "text", "word", "word_id"])
    before = F.when(F.col("word_id") >= 2, F.get(split_words("text"), F.col("word_id") - 2))
    read = read.select("datapoint_id", bare_word(F.trim("word")).alias("word"), F.coalesce(bare_word(before), F.lit("")).alias("before"))
    counted = read.join(frequency, "word", "left").join(contexts, "before", "left").join(follows, ["before", "word"], "left").fillna(0, ["n_word", "n_before", "n_pair"])
    p = (F.col("n_pair") + 1) / (F.col("n_before") + distinct + 1)
    out = stored(counted.select("datapoint_id", F.col("n_word").alias("frequency"), (-F.log2(p)).alias("surprisal")), "word-surprisal")
    mean = out.agg(F.avg("surprisal")).first()[0]
    report("word_surprisal", perplexity=None if mean is None else 2 ** mean)
    return out


WORD_SURPRISAL_SQL = r"""
WITH c AS (SELECT list_filter(regexp_split_to_array(trim(comment_text), '\s+'), lambda x: x <> '') AS w FROM comments WHERE split = 'train' AND comment_text IS NOT NULL),
e AS (SELECT unnest(w) AS w, unnest(list_concat([NULL], w[:-2])) AS v FROM c WHERE len(w) > 0),
p AS (SELECT coalesce(nullif(regexp_replace(lower(w), '[.,!?;:]+$', ''), ''), lower(w)) AS w,
             coalesce(nullif(regexp_replace(lower(v), '[.,!?;:]+$', ''), ''), lower(v), '') AS v FROM e),
u AS (SELECT w, count(*) AS n FROM p GROUP BY 1), b AS (SELECT v, count(*) AS n FROM p GROUP BY 1), vw AS (SELECT v, w, count(*) AS n FROM p GROUP BY 1, 2),
r AS (SELECT datapoint_id, lower(trim(word)) AS w, CASE WHEN word_id >= 2 THEN lower(list_filter(regexp_split_to_array(trim(text), '\s+'), lambda x: x <> '')[word_id - 1]) END AS v
      FROM word_reads),
s AS (SELECT datapoint_id, coalesce(nullif(regexp_replace(w, '[.,!?;:]+$', ''), ''), w) AS w, coalesce(nullif(regexp_replace(v, '[.,!?;:]+$', ''), ''), v, '') AS v FROM r)
SELECT datapoint_id, coalesce(u.n, 0) AS frequency,
       -log2((coalesce(vw.n, 0) + 1) / (coalesce(b.n, 0) + (SELECT count(*) FROM u) + 1)) AS surprisal
FROM s LEFT JOIN u ON s.w = u.w LEFT JOIN b ON s.v = b.v LEFT JOIN vw ON s.v = vw.v AND s.w = vw.w"""
