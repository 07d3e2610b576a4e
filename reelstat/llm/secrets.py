"""Secret scan over every version of every text, remembered in a ledger of contents.

A text is known by its SHA-256. The ledger holds, for each content, the rules
(with their version) that have been run on it and what they found. A scan runs
only the rules that a content hasn't seen in their present version, appends
the findings, and joins them back to every document with that content. All of
it is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if group ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, least=6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX = Rule("hex", r"[0-9a-f]+", least=24)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY)

FINDING = "struct<start:bigint,rule:int,end:bigint,kind:string>"  # sorts by start, then rule
LEDGER_SCHEMA = f"content binary, rules array<string>, findings array<{FINDING}>"


def matches(text: Column, rule: Rule, order: int) -> Column:
    """The spans of a rule's leftmost matches that don't overlap, in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    the sum of their lengths gives every start.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"),
                         F.transform(checked, F.length).alias("checked"))
    empty = F.array().cast(f"array<{FINDING}>")

    def step(state, x):
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"),
                        F.lit(rule.kind).alias("kind")).cast(FINDING)
        return F.struct(end.alias("at"), F.when(x["checked"] >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def _could_match(text: Column, rule: Rule) -> Column:
    """A cheap test that no text with a finding fails: for a run of one class of characters, that the run is long enough."""
    run = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    return text.rlike(f"{run[1]}{{{rule.least}}}" if run else rule.pattern)


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Run on each row (content, text, todo) the rules whose labels are in ``todo``."""
    none = F.array().cast(f"array<{FINDING}>")
    found = [F.when(F.array_contains("todo", r.label) & _could_match(F.col("text"), r), matches(F.col("text"), r, i))
             .otherwise(none) for i, r in enumerate(rules)]
    return contents.select("content", F.col("todo").alias("rules"), F.flatten(F.array(*found)).alias("findings"))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at path ``ledger`` hasn't seen; return doc_id and content per document.

    The ledger is a parquet folder that only grows. A content that several
    documents share is read and scanned once.
    """
    spark = docs.sparkSession
    labels = F.array(*[F.lit(r.label) for r in rules])
    paths = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
            .groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    # One document stands for each content. Its text is fetched by doc_id, which is spread evenly.
    unseen = (paths.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
              .join(seen, "content", "left")
              .withColumn("todo", F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("todo") > 0).select("content", F.col("doc_id").alias("reader"), "todo"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fresh = (texts.join(unseen, F.col("doc_id").eqNullSafe(F.col("reader")))
             .where(F.unhex(F.sha2("text", 256)) == F.col("content")))
    scan_contents(fresh, rules).write.mode("append").parquet(ledger)
    return paths


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and findings (start, rule, end, kind; by start, then rule) of every row of ``docs``.

    A null text counts as empty and has no findings. Repeated rows each get
    their findings. ``ledger`` is the path of a lasting ledger; without one a
    new ledger is made for this call.
    """
    ledger = ledger or scratch_path(docs.sparkSession, "secret_ledger")
    paths = update_ledger(docs, ledger, rules)
    kinds = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.label))])
    known = (docs.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where(F.size("findings") > 0)
             # Findings of another version of a rule don't count.
             .withColumn("findings", F.filter("findings", lambda f: F.array_contains("rules", kinds[f["kind"]])))
             .groupBy("content").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))
    return (paths.join(known, "content", "left")
            .select("doc_id", F.coalesce("findings", F.array().cast(f"array<{FINDING}>")).alias("findings")))
