"""Secret scanning with a ledger of texts already seen.

Texts are addressed by their SHA-256, so a text that occurs at many paths, or in many versions of
one, is a single blob. The ledger has an entry for each blob and version of the rules that was
scanned, with what was found. A run scans only blobs without an entry for the current rules, and
then joins findings back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scans import written
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Finds matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What stands between the lines of a key: white space, or the escapes, quotes and marks of the code or mail that holds it.
BETWEEN = r"""(?:\\++[rn]?|[\s"'+,;>*#])++"""
#: A private key: to its END line, or if that is missing, over headers and long base64 lines and a shorter last one.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{BETWEEN}[A-Za-z-]++:\x20[\s\S]{{0,400}}?)?(?:{BETWEEN}[A-Za-z0-9+/=]{{20,}}+)++"
    rf"(?:{BETWEEN}(?:[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+|[A-Za-z]++(?![^\r\n])))?)?")

#: In the order in which findings that start together are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
)

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def address(text: Column) -> Column:
    """The blob that a text is; a null text is the empty one."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def spans_of(text: Column, found: Column, rank: int, rule: Rule) -> Column:
    """Where the matches in ``found`` lie: each starts after the texts between matches and the matches before it."""
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("match"),
                         F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + part["gap"]
        end = begin + F.coalesce(part["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(part["value"] >= rule.least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, start, step, lambda seen: seen["spans"])) \
        .otherwise(F.array().cast(SPANS))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries (``blob``, ``rules``, ``spans``) of texts (``blob``, ``text``).

    Matches of a rule are the leftmost that don't overlap. Spans count code points, end exclusive, and
    are sorted by start, then in the order of the rules.
    """
    found = blobs.select("blob", "text", *[F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"found{i}")
                                           for i, r in enumerate(rules)])
    spans = F.concat(*[spans_of(F.col("text"), F.col(f"found{i}"), i, r) for i, r in enumerate(rules)])
    return found.select("blob", F.lit(rules_version(rules)).alias("rules"), F.array_sort(spans).alias("spans"))


def new_entries(df: DataFrame, text: str = "text", ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries of the texts in ``df`` that ``ledger`` doesn't have for these rules. Append them to it."""
    blobs = df.select(address(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("rules") == rules_version(rules)).select("blob"), "blob", "left_anti")
    return written(scan(blobs.dropDuplicates(["blob"]), rules), "secret-ledger")


def find_secrets(df: DataFrame, text: str = "text", ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with ``spans``, the secrets in each row's text (an array, empty if there are none).

    Null texts have no secrets; repeated rows get the same spans; a column ``spans`` of ``df`` is replaced.
    """
    entries = new_entries(df, text, ledger, rules)
    if ledger is not None:
        entries = entries.unionByName(ledger.filter(F.col("rules") == rules_version(rules)).select("blob", "rules", "spans"))
    own = [c for c in df.columns if c != "spans"]
    found = entries.filter(F.size("spans") > 0).select("blob", F.col("spans").alias("found")).dropDuplicates(["blob"])
    return df.select(F.struct(*own).alias("row"), address(F.col(text)).alias("blob")).join(found, "blob", "left") \
        .select("row.*", F.coalesce("found", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ``spans`` cover replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(seen: Column, span: Column) -> Column:
        before = F.concat(seen["done"], F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit(mark))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= seen["at"], before).otherwise(seen["done"]).alias("done"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda seen: F.concat(seen["done"], F.substring(text, seen["at"] + 1, F.length(text)))))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of the first three kinds."""
    kinds = [r.kind for r in RULES[:3]]

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_secrets(docs).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
