"""Jobs over ``comments``: user comments with six 0/1 labels and a train/test split.

Text features (tokens, TF-IDF, vocabularies) are fitted on training comments only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import collapse_whitespace, letters, with_bigrams, word_tokens
from quarry.operators.ordered import ordered_index
from quarry.session import scratch_path
from quarry.sources.tables import read_table, stored

LABELS = ["toxic", "insult", "threat", "obscene", "spam", "off_topic"]
TOKEN_SQL = r"regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]{2,}')"


def comments(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "comments", columns)


# ---------------------------------------------------------------------------------------------

def stratified_folds(df: DataFrame, id_col: str, strata: str, k: int, seed: int = 17) -> DataFrame:
    """Fold 0..k-1 per row: rows of each stratum are ordered by a seeded hash of the id and dealt
    round-robin, so fold sizes in a stratum differ by at most one and the assignment depends only
    on (seed, id), never on partitioning."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    pos = ordered_index(keyed, [strata], ["_h", id_col], name="_p")
    return pos.withColumn("fold", F.pmod(F.col("_p") - 1, F.lit(k)).cast("int")).drop("_h", "_p")


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Stratified (by toxic) 5-fold assignment of training comments."""
    train = comments(spark, root, ["comment_id", "split", "toxic"]).filter(F.col("split") == "train")
    return stratified_folds(train, "comment_id", "toxic", k, seed).select("comment_id", "fold")


def comment_label_stats(spark: SparkSession, root: str) -> DataFrame:
    """Positives per label and the distribution of label counts per fully labelled comment."""
    data = comments(spark, root, LABELS)
    cond = F.lit(True)
    for c in LABELS:
        cond = cond & F.col(c).isNotNull()
    data = data.filter(cond)
    per_label = data.agg(*[F.count_if(F.col(c) == 1).alias(c) for c in LABELS]) \
        .selectExpr(f"stack({len(LABELS)}, " + ", ".join(f"'{c}', `{c}`" for c in LABELS) + ") AS (label, n)") \
        .select(F.lit("label").alias("kind"), "label", F.lit(None).cast("int").alias("k"), "n")
    total = sum((F.col(c) for c in LABELS), F.lit(0))
    per_row = data.groupBy(total.cast("int").alias("k")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("per_row").alias("kind"), F.lit(None).cast("string").alias("label"), "k", "n")
    return per_label.unionByName(per_row)


COMMENT_LABEL_STATS_SQL = ("WITH l AS (SELECT * FROM comments WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in LABELS) + ")\n"
                           + " UNION ALL ".join(f"SELECT 'label' AS kind, '{c}' AS label, CAST(NULL AS INT) AS k, count(*) FILTER (WHERE {c} = 1) AS n FROM l"
                                                for c in LABELS)
                           + "\nUNION ALL SELECT 'per_row', NULL, CAST(" + " + ".join(LABELS) + " AS INT), count(*) FROM l GROUP BY 3")


def comment_split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Test comments whose normalised text also occurs in training, with the match count, plus a
    summary row (comment_id null) holding the share of test comments that match."""
    data = comments(spark, root, ["comment_id", "split", "comment_text"]) \
        .withColumn("norm", collapse_whitespace(F.lower("comment_text")))
    train = data.filter((F.col("split") == "train") & F.col("norm").isNotNull()) \
        .groupBy("norm").agg(F.count(F.lit(1)).alias("n_train_matches"))
    test = data.filter(F.col("split") == "test")
    matched = test.join(train, "norm").select("comment_id", "n_train_matches", F.lit(None).cast("double").alias("share"))
    n_test = test.count()
    summary = matched.agg(F.lit(None).cast("bigint").alias("comment_id"), F.lit(None).cast("bigint").alias("n_train_matches"),
                          (F.count(F.lit(1)) / F.lit(float(n_test)) if n_test else F.lit(None).cast("double")).alias("share"))
    return matched.unionByName(summary)


COMMENT_SPLIT_OVERLAP_SQL = r"""
WITH d AS (SELECT comment_id, split, trim(regexp_replace(lower(comment_text), '\s+', ' ', 'g')) AS norm FROM comments),
tr AS (SELECT norm, count(*) AS n FROM d WHERE split = 'train' AND norm IS NOT NULL GROUP BY 1),
m AS (SELECT d.comment_id, tr.n FROM d JOIN tr USING (norm) WHERE d.split = 'test')
SELECT comment_id, n AS n_train_matches, CAST(NULL AS DOUBLE) AS share FROM m
UNION ALL SELECT NULL, NULL, (SELECT count(*) FROM m) / (SELECT count(*) FROM d WHERE split = 'test')"""


def term_counts(data: DataFrame, text: str = "comment_text", id_col: str = "comment_id", bigrams: bool = True) -> DataFrame:
    """(id, term, cnt) for lowercase word tokens (and adjacent pairs); null text gives no rows."""
    toks = data.filter(F.col(text).isNotNull()).select(id_col, word_tokens(text).alias("_toks"))
    terms = with_bigrams(F.col("_toks")) if bigrams else F.col("_toks")
    return toks.select(id_col, F.explode(terms).alias("term")).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("cnt"))


def fit_tfidf(train: DataFrame, max_features: int = 20000, text: str = "comment_text", id_col: str = "comment_id") -> DataFrame:
    """Vocabulary (term, idf): the ``max_features`` terms with the largest training count (ties by
    term), idf = ln((1+n)/(1+df)) + 1. Its size is bounded by ``max_features``."""
    n = train.count()
    tc = term_counts(train, text, id_col)
    vocab = tc.groupBy("term").agg(F.sum("cnt").alias("tot"), F.count(F.lit(1)).alias("df")) \
        .orderBy(F.col("tot").desc(), F.col("term")).limit(max_features)
    return vocab.select("term", (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def apply_tfidf(df: DataFrame, vocab: DataFrame, text: str = "comment_text", id_col: str = "comment_id") -> DataFrame:
    """(id, term, weight): raw count x idf over vocabulary terms, L2-normalised per row."""
    tc = term_counts(df, text, id_col)
    w = tc.join(F.broadcast(vocab), "term").withColumn("w", F.col("cnt") * F.col("idf"))
    norms = w.groupBy(id_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return w.join(norms, id_col).select(id_col, "term", (F.col("w") / F.col("norm")).alias("weight")) \
        .filter(F.col("weight") > 0)


def comment_tfidf(spark: SparkSession, root: str, max_features: int = 20000) -> DataFrame:
    """TF-IDF weights of unigrams and bigrams per comment with a vocabulary fitted on training rows."""
    data = comments(spark, root, ["comment_id", "split", "comment_text"])
    vocab = fit_tfidf(data.filter(F.col("split") == "train"), max_features)
    return apply_tfidf(data, vocab)


COMMENT_TFIDF_SQL = f"""
WITH c AS (SELECT comment_id, split, {TOKEN_SQL} AS t FROM comments WHERE comment_text IS NOT NULL),
terms AS (SELECT comment_id, split, unnest(t) AS term FROM c
          UNION ALL
          SELECT comment_id, split, t[i] || ' ' || t[i + 1] FROM (
              SELECT comment_id, split, t, unnest(generate_series(1, len(t) - 1)) AS i FROM c WHERE len(t) > 1)),
tc AS (SELECT comment_id, split, term, count(*) AS cnt FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM comments WHERE split = 'train'),
vocab AS (SELECT term, sum(cnt) AS tot, count(*) AS df FROM tc WHERE split = 'train' GROUP BY term
          ORDER BY tot DESC, term LIMIT 20000),
w AS (SELECT comment_id, term, cnt * (ln((1 + n) / (1 + df)) + 1) AS w FROM tc JOIN vocab USING (term), n)
SELECT comment_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight FROM w"""


def vocabulary(train: DataFrame, text: str = "comment_text") -> DataFrame:
    """(token, id, count): distinct training tokens in binary order with ids 1..n (0 is padding)."""
    toks = train.filter(F.col(text).isNotNull()).select(F.explode(word_tokens(text)).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return ordered_index(counts, [], ["token"], name="id").select("token", F.col("id").cast("int").alias("id"), "count")


def word_vocab(spark: SparkSession, root: str) -> DataFrame:
    """Sorted word vocabulary of training comments, id 0 reserved for padding."""
    train = comments(spark, root, ["split", "comment_text"]).filter(F.col("split") == "train")
    return vocabulary(train)


WORD_VOCAB_SQL = f"""
SELECT token, CAST(row_number() OVER (ORDER BY token) AS INT) AS id, count(*) AS count
FROM (SELECT unnest({TOKEN_SQL}) AS token FROM comments WHERE split = 'train' AND comment_text IS NOT NULL)
GROUP BY token"""


def token_blocks(train: DataFrame, vocab: DataFrame, size: int = 128, id_col: str = "comment_id",
                 text: str = "comment_text") -> DataFrame:
    """Concatenate the encoded rows in id order and cut consecutive ``size``-token blocks; the
    final partial block is dropped unless it is the only one.

    Each token gets a global index = (tokens of earlier rows, from a balanced ordered scan of the
    per-row lengths) + its position in the row; blocks are groups of ``size`` consecutive indexes,
    so no task ever holds more than one block's tokens plus its share of the scan.
    """
    toks = train.filter(F.col(text).isNotNull()).select(id_col, F.posexplode(word_tokens(text)).alias("i", "token"))
    ids = toks.join(vocab.select("token", "id"), "token")  # unknown tokens drop out here
    # one row's tokens are bounded by its text length, so a plain window per row is safe here
    ranked = ids.select(id_col, "i", "id").withColumn("j", F.row_number().over(Window.partitionBy(id_col).orderBy("i")))
    lengths = ranked.groupBy(id_col).agg(F.count(F.lit(1)).alias("len"))
    starts = ordered_index(lengths, [], [id_col], name="_r", sums={"_end": "len"})
    total = starts.agg(F.max("_end")).first()[0] or 0
    n_blocks = max(1, total // size) if total else 0
    glob = ranked.join(starts.select(id_col, (F.col("_end") - F.col("len")).alias("start")), id_col) \
        .withColumn("g", F.col("start") + F.col("j") - 1)
    cut = glob.withColumn("block", F.floor(F.col("g") / size).cast("bigint")).filter(F.col("block") < n_blocks)
    blocks = cut.groupBy("block").agg(F.array_sort(F.collect_list(F.struct(F.col("g"), F.col("id")))).alias("s"))
    ids_arr = F.transform("s", lambda x: x["id"]).cast("array<int>")
    return blocks.select("block", ids_arr.alias("input_ids"), ids_arr.alias("labels"))


def pack_token_blocks(spark: SparkSession, root: str, size: int = 128) -> DataFrame:
    """Training comments encoded with the word vocabulary, packed into 128-token blocks and written
    as Parquet under the checkpoint folder; returns the written table."""
    train = comments(spark, root, ["comment_id", "split", "comment_text"]).filter(F.col("split") == "train")
    blocks = token_blocks(train, vocabulary(train), size)
    path = scratch_path(spark, f"token_blocks-{uuid.uuid4().hex}")
    blocks.write.mode("error").parquet(path)
    return spark.read.parquet(path)


PACK_TOKEN_BLOCKS_SQL = f"""
WITH v AS ({WORD_VOCAB_SQL}),
t AS (SELECT comment_id, unnest({TOKEN_SQL}) AS token, unnest(generate_series(1, len({TOKEN_SQL}))) AS i
      FROM comments WHERE split = 'train' AND comment_text IS NOT NULL),
g AS (SELECT row_number() OVER (ORDER BY comment_id, i) - 1 AS g, v.id FROM t JOIN v USING (token)),
n AS (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE greatest(1, count(*) // 128) END AS nb FROM g)
SELECT CAST(g // 128 AS BIGINT) AS block, list(id ORDER BY g) AS input_ids, list(id ORDER BY g) AS labels
FROM g, n WHERE g // 128 < nb GROUP BY 1"""


# ---------------------------------------------------------------------------------------------
# models

def _tfidf_pipeline(max_features: int = 20000):
    """Count vectors over the training vocabulary of unigrams and bigrams, IDF weights and L2 norm."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
    return Pipeline(stages=[CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=max_features, minDF=1.0),
                            IDF(inputCol="tf", outputCol="idf"), Normalizer(inputCol="idf", outputCol="features", p=2.0)])


def _with_terms(df: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("comment_text"), F.lit(""))
    return df.withColumn("_toks", word_tokens(text)).withColumn("terms", with_bigrams(F.col("_toks"))).drop("_toks")


def comment_multilabel_classifier(spark: SparkSession, root: str, reg: float = 0.001) -> DataFrame:
    """Probability of each of the six labels for every test comment: TF-IDF fitted on training
    comments, one logistic regression per label (the features are computed and cached once). Terms and held-out predictions
    are kept as tables, since the training and the six curves read them again and again.
    Case and surrounding white space do not change the tokens; the job reports per-label ROC AUC
    on a held-out fifth of the training rows."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from quarry.operators.metrics import roc_auc
    from quarry.operators.models import holdout
    from quarry.reporting import report
    data = stored(_with_terms(comments(spark, root, ["comment_id", "split", "comment_text", *LABELS])).drop("comment_text"), "comment-terms")
    train = data.filter(F.col("split") == "train")

    def fit_all(rows):
        from concurrent.futures import ThreadPoolExecutor
        feats = _tfidf_pipeline().fit(rows)
        encoded = feats.transform(rows).select("features", *LABELS).persist()

        def fit_one(lbl):
            part = encoded.filter(F.col(lbl).isNotNull()).withColumn("y", F.col(lbl).cast("double"))
            return lbl, LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, maxIter=30, tol=1e-4).fit(part)

        # the six fits are independent Spark jobs; submitting them together keeps the executors busy
        with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
            models = dict(pool.map(fit_one, LABELS))
        encoded.unpersist()
        return feats, models

    def score(feats, models, rows):
        out = feats.transform(rows)
        for lbl in LABELS:
            m = models[lbl]
            out = m.setProbabilityCol(f"_p_{lbl}").setPredictionCol(f"_y_{lbl}").setRawPredictionCol(f"_r_{lbl}").transform(out) \
                .withColumn(lbl + "_prob", vector_to_array(f"_p_{lbl}")[1])
        return out

    fit_part, held = train.filter(~holdout("comment_id")), train.filter(holdout("comment_id"))
    feats, models = fit_all(fit_part)
    scored = stored(score(feats, models, held).select(*LABELS, *[lbl + "_prob" for lbl in LABELS]), "held-out-comments")
    aucs = {lbl: roc_auc(scored.filter(F.col(lbl).isNotNull()), lbl, lbl + "_prob") for lbl in LABELS}
    report("comment_multilabel_classifier", holdout_auc=aucs,
           mean_auc=sum(a for a in aucs.values() if a is not None) / max(1, sum(a is not None for a in aucs.values())))
    feats, models = fit_all(train)
    test = score(feats, models, data.filter(F.col("split") == "test"))
    return test.select("comment_id", *[F.col(lbl + "_prob").alias(lbl) for lbl in LABELS])


def hashed_text_encoder(dim: int = 64, seed: int = 0):
    """A small stand-in for a pretrained text encoder: character-trigram counts hashed into 2^12
    buckets, projected by a fixed seeded random matrix to ``dim`` values and L2-normalised. It is
    the kind of callable ``batch_predict`` loads once per worker and applies to whole batches."""
    import numpy as np
    import zlib
    rng = np.random.default_rng(seed)
    proj = rng.standard_normal((1 << 12, dim)) / np.sqrt(dim)

    def predict(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, t in enumerate(texts):
            s = f"  {str(t).lower()}  "
            idx = [zlib.crc32(s[j:j + 3].encode("utf-8")) & 0xFFF for j in range(len(s) - 2)]
            if idx:
                v = proj[np.bincount(idx, minlength=1 << 12).nonzero()[0]].sum(0)
                n = np.linalg.norm(v)
                out[i] = v / n if n > 0 else v
        return out

    return predict


def batch_predict(df: DataFrame, make_model, input_col: str, output_col: str, dim: int, batch_size: int = 256) -> DataFrame:
    """Apply a caller's model to ``input_col`` in Arrow batches: ``make_model()`` runs once per
    Python worker and returns a function from a numpy batch to a (batch, dim) array."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T
    udf = predict_batch_udf(make_model, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                            input_tensor_shapes=None)
    return df.withColumn(output_col, udf(F.col(input_col)))


def batch_model_inference(spark: SparkSession, root: str, dim: int = 64) -> DataFrame:
    """One embedding vector per comment from a text encoder applied in batches (null text as '')."""
    data = comments(spark, root, ["comment_id", "comment_text"]) \
        .withColumn("text", F.coalesce(F.col("comment_text"), F.lit("")))
    return batch_predict(data, lambda: hashed_text_encoder(dim), "text", "embedding", dim).select("comment_id", "embedding")


def comment_language_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per comment language and split: row count, share of each label among labelled rows, and
    text-length quartiles (code points, interpolated) -- to spot languages whose test comments
    differ from training. One grouped aggregate."""
    data = comments(spark, root, ["split", "lang", "comment_text", *LABELS])
    length = F.char_length("comment_text")
    out = data.groupBy("lang", "split").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(f"{c}_rate") for c in LABELS],
        F.percentile(length, [0.25, 0.5, 0.75]).alias("q"))
    return out.select("lang", "split", "n", *[f"{c}_rate" for c in LABELS], F.col("q")[0].alias("len_q1"),
                      F.col("q")[1].alias("len_median"), F.col("q")[2].alias("len_q3"))


COMMENT_LANGUAGE_PROFILE_SQL = ("SELECT lang, split, count(*) AS n, "
                                + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}_rate" for c in LABELS)
                                + ", quantile_cont(length(comment_text), 0.25) AS len_q1, quantile_cont(length(comment_text), 0.5) AS len_median, "
                                + "quantile_cont(length(comment_text), 0.75) AS len_q3 FROM comments GROUP BY lang, split")


def comment_language_identifier(spark: SparkSession, root: str, terms: int = 400) -> DataFrame:
    """Language of every test comment as its text suggests, next to the language it is filed under.

    Boosted trees, one model per language against the rest, look at the shares of single characters and of pairs in the text (the
    ``terms`` most frequent). A fifth of the training comments isn't learnt from: it says when to stop and gives the
    log loss. Without training comments nothing is predicted. The predictions are kept as a table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import CountVectorizer, Normalizer
    from quarry.operators.boosting import boosted_classes, likeliest
    from quarry.operators.metrics import classification_report, log_loss
    from quarry.operators.models import holdout
    from quarry.reporting import report
    data = comments(spark, root, ["comment_id", "split", "lang", "comment_text"]).withColumn("letters", letters("comment_text")) \
        .withColumn("terms", with_bigrams(F.col("letters")))
    train, test = data.filter((F.col("split") == "train") & F.col("lang").isNotNull()), data.filter(F.col("split") == "test")
    langs = sorted(r["lang"] for r in train.select("lang").distinct().collect())
    if not langs:
        return test.select("comment_id", "lang", F.lit(None).cast("string").alias("predicted_lang"), F.lit(None).cast("double").alias("probability"))
    features = Pipeline(stages=[CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=terms),
                                Normalizer(inputCol="counts", outputCol="features", p=1.0)]).fit(train)
    place = F.array_position(F.array(*[F.lit(x) for x in langs]), F.col("lang"))
    learnt = stored(features.transform(train).select("features", (place - 1).cast("double").alias("y"), holdout("comment_id").alias("held")), "language-features")
    held = learnt.filter("held")
    predict = boosted_classes(learnt, "features", "y", len(langs), held=None if held.isEmpty() else "held", depth=3, step=0.3)
    name, probability = likeliest(langs)
    found = predict(features.transform(test)).withColumn("predicted_lang", name).withColumn("probability", probability)
    out = stored(found.select("comment_id", "lang", "predicted_lang", "probability"), "comment-languages")
    with_text = out.join(test.filter(F.trim("comment_text") != "").select("comment_id"), "comment_id")
    report("comment_language_identifier", holdout_log_loss=log_loss(predict(held), F.get("probabilities", F.col("y").cast("int"))),
           test_macro_f1=classification_report(with_text, "lang", "predicted_lang", langs)["macro_f1"])
    return out
