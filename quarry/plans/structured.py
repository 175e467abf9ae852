"""Jobs over ``format_samples``: structured-output requests with their truth fields, the truth
rendered in the requested format, and a model's raw answer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import FORMATS, parse_record, record_from_struct, record_get, render_record, trim_generation
from quarry.operators.ordered import ordered_index
from quarry.session import scratch_path
from quarry.sources.tables import read_table

#: Record fields in rendering order, and the ones written as numbers.
FIELDS = ["name", "age", "email", "city", "country", "occupation", "phone", "score"]
NUMERIC = ["age", "score"]


def samples(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "format_samples", columns)


def generation_trim(spark: SparkSession, root: str, cut_roles: bool = True) -> DataFrame:
    """Raw generations cut at the first stop marker with role words removed, ready to parse."""
    data = samples(spark, root, ["sample_id", "format", "prediction"])
    return trim_generation(data, "prediction", "format", "trimmed", cut_roles).select("sample_id", "trimmed")


def format_char_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean character error rate (edit distance / truth length) of trimmed predictions, per format
    and overall ('__all__')."""
    data = trim_generation(samples(spark, root, ["sample_id", "format", "output", "prediction"]), "prediction", "format")
    cer = F.levenshtein(F.coalesce("trimmed", F.lit("")), F.col("output")) / F.greatest(F.char_length("output"), F.lit(1))
    per = data.select("format", cer.alias("cer"))
    by_fmt = per.groupBy("format").agg(F.count(F.lit(1)).alias("n"), F.avg("cer").alias("cer"))
    overall = per.agg(F.lit("__all__").alias("format"), F.count(F.lit(1)).alias("n"), F.avg("cer").alias("cer"))
    return by_fmt.unionByName(overall)


def _match(key: str, pred: F.Column, truth: F.Column) -> F.Column:
    num = F.trim(pred).try_cast("double")
    if key == "age":
        return F.coalesce(num.try_cast("long") == truth.cast("long"), F.lower(F.trim(pred)) == truth.cast("string"), F.lit(False))
    if key == "score":
        return F.coalesce(F.abs(num - truth.cast("double")) < 0.01, F.lit(False))
    return F.coalesce(F.lower(F.trim(pred)) == F.lower(F.trim(truth.cast("string"))), F.lit(False))


def score_predictions(data: DataFrame) -> DataFrame:
    """Per sample: valid (parses as one flat record of its format), field accuracy over the
    non-null truth fields, and score = 0.5*valid + 0.5*accuracy."""
    parsed = trim_generation(data, "prediction", "format").withColumn("rec", parse_record(F.col("trimmed"), F.col("format")))
    hits = [F.when(F.col(f"fields.{k}").isNotNull(), _match(k, record_get(F.col("rec"), k), F.col(f"fields.{k}")).cast("int"))
            for k in FIELDS]
    present = sum((F.col(f"fields.{k}").isNotNull().cast("int") for k in FIELDS), F.lit(0))
    correct = sum((F.coalesce(h, F.lit(0)) for h in hits), F.lit(0))
    valid = F.col("rec").isNotNull().cast("int")
    acc = F.when(F.col("rec").isNull() | (present == 0), F.lit(0.0)).otherwise(correct / present)
    return parsed.select("sample_id", "format", valid.alias("valid"), acc.alias("field_accuracy")) \
        .withColumn("score", F.lit(0.5) * F.col("valid") + F.lit(0.5) * F.col("field_accuracy"))


def structured_output_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Validity, field accuracy and score per sample, mean score per format, and overall mean
    score and valid ratio ('__all__'); aggregates rounded to 4 decimals."""
    scored = score_predictions(samples(spark, root, ["sample_id", "format", "fields", "prediction"]))
    rows = scored.select("sample_id", "format", "valid", "field_accuracy", "score", F.lit(None).cast("double").alias("valid_ratio"))
    r4 = lambda c: F.round(c.cast("decimal(38,12)"), 4).cast("double")
    by_fmt = scored.groupBy("format").agg(r4(F.avg("score")).alias("score")).select(
        F.lit(None).cast("bigint").alias("sample_id"), "format", F.lit(None).cast("int").alias("valid"),
        F.lit(None).cast("double").alias("field_accuracy"), "score", F.lit(None).cast("double").alias("valid_ratio"))
    overall = scored.agg(r4(F.avg("score")).alias("score"), r4(F.avg("valid")).alias("valid_ratio")).select(
        F.lit(None).cast("bigint").alias("sample_id"), F.lit("__all__").alias("format"), F.lit(None).cast("int").alias("valid"),
        F.lit(None).cast("double").alias("field_accuracy"), "score", "valid_ratio")
    return rows.unionByName(by_fmt).unionByName(overall)


def render_records(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's present truth fields, in field order, rendered in its format."""
    data = samples(spark, root, ["sample_id", "format", "fields"])
    rec = record_from_struct("fields", FIELDS, NUMERIC)
    return data.select("sample_id", "format", render_record(rec, F.col("format")).alias("rendered"))


# ---------------------------------------------------------------------------------------------
# synthesis and chat formatting

def value_pools(data: DataFrame) -> DataFrame:
    """(field, idx, value): distinct non-null values of every field, numbered 1.. per field."""
    long = data.select(F.explode(F.array(*[F.struct(F.lit(k).alias("field"), F.col(f"fields.{k}").cast("string").alias("value"))
                                           for k in FIELDS])).alias("e")).select("e.field", "e.value")
    distinct = long.filter(F.col("value").isNotNull()).distinct()
    return ordered_index(distinct, ["field"], ["value"], name="idx")


def synthesize_records(spark: SparkSession, data: DataFrame, quota: dict[str, int] | None = None, seed: int = 11) -> DataFrame:
    """Synthetic requests: per format ``quota[format]`` samples, each with 2-6 distinct fields whose
    values are drawn from the value pools, a request text naming every field and value, and the
    record rendered in the format. All draws are hashes of (seed, sample id, field), so the same
    seed gives the same rows on any cluster."""
    quota = quota or {f: 1000 for f in FORMATS}
    pools = value_pools(data)
    sizes = {r["field"]: r["n"] for r in pools.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}  # 8 rows
    fields = [k for k in FIELDS if sizes.get(k)]
    bounds, start = [], 0
    for f in FORMATS:
        bounds.append((f, start, start + quota.get(f, 0)))
        start += quota.get(f, 0)
    total = start
    fmt = F.lit(None).cast("string")
    for f, lo, hi in reversed(bounds):
        fmt = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(f)).otherwise(fmt)
    ids = spark.range(total).select(F.col("id").alias("sample_id"), fmt.alias("format"),
                                    (F.lit(2) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("n")), F.lit(min(5, len(fields) - 1)))).alias("nf"))
    pick = ids.select("sample_id", "format", "nf", F.posexplode(F.array(*[F.lit(k) for k in fields])).alias("order", "field")) \
        .withColumn("h", F.xxhash64(F.lit(seed), F.col("sample_id"), F.col("field")))
    size_map = F.create_map(*[x for k in fields for x in (F.lit(k), F.lit(sizes[k]))])
    # the nf fields with the smallest hashes are chosen (a per-sample sort of at most 8 values)
    chosen = pick.groupBy("sample_id", "format", "nf").agg(F.sort_array(F.collect_list(F.struct("h", "order", "field"))).alias("c")) \
        .select("sample_id", "format", F.explode(F.slice("c", 1, F.col("nf"))).alias("e")) \
        .select("sample_id", "format", "e.order", "e.field",
                (F.pmod(F.xxhash64(F.lit(seed), F.col("sample_id"), F.col("e.field"), F.lit("v")), size_map[F.col("e.field")]) + 1).alias("idx"))
    valued = chosen.join(pools, ["field", "idx"])
    grouped = valued.groupBy("sample_id", "format").agg(
        F.sort_array(F.collect_list(F.struct("order", "field", "value"))).alias("kv"),
        F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(seed), F.col("sample_id"), F.col("field"), F.lit("q")).alias("q"),
                                             F.col("field"), F.col("value")))).alias("asked"))
    rec = F.transform("kv", lambda e: F.struct(e["field"].alias("key"), e["value"].alias("value"),
                                                e["field"].isin(NUMERIC).alias("numeric")))
    # Requests vary like people's do: in their opening, what joins a field and its value, and what separates fields. Some shout,
    # but fields and values stay as they are, so the record follows from the request.
    def voiced(words: F.Column) -> F.Column:
        return F.when(F.pmod(F.xxhash64(F.lit(seed), F.col("sample_id"), F.lit("case")), F.lit(4)) == 0, F.upper(words)).otherwise(words)

    def choice(what: str, options: list[str]) -> F.Column:
        return F.element_at(F.array(*[F.lit(o) for o in options]),
                            (F.pmod(F.xxhash64(F.lit(seed), F.col("sample_id"), F.lit(what)), F.lit(len(options))) + 1).cast("int"))

    openings = ["please give me {} for: ", "need {} pls - ", "can you turn this into {}? ", "{} record with ", "make it {}: "]
    body = F.array_join(F.transform("asked", lambda e: F.concat(e["field"], F.col("joint"), e["value"])), "\x00")
    grouped = grouped.withColumn("joint", voiced(choice("joint", [" ", ": ", " is ", " = "])))
    request = F.concat(F.replace(voiced(choice("opening", openings)), F.lit("{}"), F.col("format")),
                       F.replace(body, F.lit("\x00"), voiced(choice("separator", ["; ", ", ", " and ", " / "]))))
    return grouped.select("sample_id", "format", request.alias("input"),
                          F.map_from_entries(F.transform("kv", lambda e: F.struct(e["field"], e["value"]))).alias("fields"),
                          render_record(rec, F.col("format")).alias("output"))


def structured_record_synthesis(spark: SparkSession, root: str, quota: dict[str, int] | None = None, seed: int = 11) -> DataFrame:
    """Synthetic structured-output training set with per-format quotas, written as JSON Lines
    under the checkpoint folder; returns the written table."""
    out = synthesize_records(spark, samples(spark, root, ["fields"]), quota, seed)
    path = scratch_path(spark, f"synthetic_records-{uuid.uuid4().hex}")
    out.write.mode("error").json(path)
    return spark.read.schema(out.schema).json(path)


#: System prompt of the structured-output chat examples.
SYSTEM_PROMPT = "You convert requests into structured records. Answer with the record only, in the requested format."
END_TOKEN = "<|im_end|>"
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


def token_ids(text: F.Column, vocab_size: int = 1 << 17) -> F.Column:
    """Word and punctuation tokens hashed into ``vocab_size`` ids (1..vocab_size-1; 0 is padding)."""
    toks = F.regexp_extract_all(text, F.lit(f"({TOKEN_PATTERN})"), 1)
    return F.transform(toks, lambda t: (F.pmod(F.xxhash64(t), F.lit(vocab_size - 1)) + 1).cast("int"))


def chat_examples(data: DataFrame, max_tokens: int = 1024, vocab_size: int = 1 << 17) -> DataFrame:
    """System, user and assistant messages per sample (assistant text ends with the end token),
    token ids capped at ``max_tokens``, and labels with every prompt position set to -100."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("input").alias("content")),
        F.struct(F.lit("assistant").alias("role"), F.concat(F.col("output"), F.lit(END_TOKEN)).alias("content")))
    prompt = F.concat(F.lit("system: " + SYSTEM_PROMPT + "\nuser: "), F.col("input"), F.lit("\nassistant: "))
    with_ids = data.select("sample_id", "format", messages.alias("messages"),
                           token_ids(prompt, vocab_size).alias("_p"),
                           token_ids(F.concat(F.col("output"), F.lit(" " + END_TOKEN)), vocab_size).alias("_a"))
    ids = F.concat("_p", "_a")
    labels = F.concat(F.transform("_p", lambda x: F.lit(-100)), F.col("_a"))
    return with_ids.select("sample_id", "format", "messages",
                           F.slice(ids, 1, max_tokens).alias("input_ids"), F.slice(labels, 1, max_tokens).alias("labels"),
                           (F.size(ids) > max_tokens).alias("truncated"))


def chat_training_examples(spark: SparkSession, root: str, max_tokens: int = 1024) -> DataFrame:
    """Chat-formatted training examples of the structured-output samples."""
    return chat_examples(samples(spark, root, ["sample_id", "format", "input", "output"]), max_tokens)
