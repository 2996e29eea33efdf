"""Secrets in texts, scanned once per distinct text and rule set.

A ledger records which contents (by SHA-256) were scanned under which version
of the rules, with what was found. A run scans only contents that the ledger
does not hold for the current version, and joins findings back to every row
that carries the content. Everything runs as DataFrame and SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.runtime import new_run_folder
from marketlake.sources.raw import read_raw


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]+", shortest=24),
)
# A private key runs to its END line. If another key begins before that, or nothing ends it, it runs over the lines
# that can belong to it: long runs of base64 and directly following lines of nothing else. Line breaks may be escaped.
# Possessive repeats keep Java's matcher from recursing, which long keys would overflow.
_TO_END = r"(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
_KEY_LINES = (
    r"(?:(?:\\[rn]|\s)*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{20,}+)"
    r"|(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?![^\r\n\\\"']))*+"
)
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END}|{_KEY_LINES})"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
PIECE = 1_000  # code points


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever a rule changes, which makes known contents unseen again."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all earlier ones merged, starting from 0.

    Appending copies an array, so the values are taken in blocks of the square
    root of their count; long arrays then cost little more than their length.
    """
    append = lambda done, value: F.concat(done, F.array(merge(F.element_at(done, -1), value)))
    walk = lambda block: F.aggregate(block, F.array(F.lit(0)), append)  # one entry more than the block: its total

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: walk(F.slice(values, at, width)))
        return _let(blocks, joined)

    def joined(blocks: Column) -> Column:
        starts = walk(F.transform(blocks, lambda block: F.element_at(block, -1)))
        shifted = lambda block, start: F.transform(F.slice(block, 1, F.size(block) - 1), lambda value: merge(start, value))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), shifted))

    return _let(values, lambda v: F.when(F.size(v) > 0, in_blocks(v)).otherwise(F.array().cast("array<int>")))


def _spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Places of one rule's matches, in code points, from what lies between them."""
    # A run of hex digits is only worth splitting at if it is long enough.
    pattern = f"(?<![0-9a-f])[0-9a-f]{{{rule.shortest},}}" if rule.kind == "hex" else rule.pattern
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)  # one more than there are matches
    measured = {"measured": lengths(rule.group)} if rule.group else {}
    columns = {"gap": gaps, "match": lengths(0), **measured}
    parts = F.filter(F.arrays_zip(*(c.alias(name) for name, c in columns.items())), lambda p: p["match"].isNotNull())

    def placed(parts: Column) -> Column:
        before = _before_each(F.transform(parts, lambda p: p["gap"] + p["match"]), lambda a, b: a + b)
        span = lambda p, at: F.struct(
            (at + p["gap"]).alias("start"),
            F.lit(rank).alias("rank"),
            (at + p["gap"] + p["match"]).alias("end"),
            F.lit(rule.kind).alias("kind"),
            p["measured" if rule.group else "match"].alias("measured"),
        )
        long_enough = F.filter(F.zip_with(parts, before, span), lambda s: s["measured"] >= rule.shortest)
        return F.transform(long_enough, lambda s: F.struct(*(s[name].alias(name) for name in ("start", "rank", "end", "kind"))))

    return F.when(text.rlike(pattern), _let(parts, placed).cast(SPANS)).otherwise(F.array().cast(SPANS))


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text by start, then by the order of the rules."""
    return F.array_sort(F.concat(*(_spans_of(text, rule, rank) for rank, rule in enumerate(rules))))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """(blob, version, spans) of everything scanned so far; None before the first scan."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def scan_texts(
    docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with a column ``spans``; contents new to the ledger are scanned and added to it.

    A null text counts as empty. Equal texts are scanned once, also if they
    make up a large part of all rows. An empty table gives no rows.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    path = F.coalesce(F.col(key).cast("string"), F.lit(""))
    unseen = docs.select(blob.alias("blob"), path.alias("path"))
    known = read_ledger(spark, ledger)
    if known is not None:
        unseen = unseen.join(known.where(F.col("version") == version), "blob", "left_anti")
    # One path stands for each unseen content. Texts are dealt out by content and path, so copies spread.
    carriers = unseen.groupBy("blob").agg(F.min("path").alias("path")).hint("shuffle_hash")
    texts = docs.select(blob.alias("blob"), path.alias("path"), F.col(text).alias("_text"))
    scanned = texts.join(carriers, ["blob", "path"]).select("blob", find_spans(F.col("_text"), rules).alias("spans"))
    # Rows that share content and path were both scanned; the ledger takes one.
    entries = scanned.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("version"), "spans")
    entries.write.mode("append").parquet(ledger)

    found = read_ledger(spark, ledger).where((F.col("version") == version) & (F.size("spans") > 0))
    findings = found.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    return (
        docs.withColumn("_blob", blob)
        .join(findings, "_blob", "left")
        .withColumn("spans", F.coalesce("_spans", F.array().cast(SPANS)))
        .drop("_blob", "_spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``[SECRET]``."""
    # Finding a place in a string means walking there from its start, so places are sought in short pieces of the text.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """What lies from ``start`` to before ``end``; empty if that is nothing."""
        first = lambda n: F.greatest(start - n * PIECE, F.lit(0))
        part = lambda n: F.substr(pieces[n], first(n) + 1, F.least(end - n * PIECE, F.lit(PIECE)) - first(n))
        numbers = F.sequence(F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int"))
        return F.when(end > start, F.array_join(F.transform(numbers, part), "")).otherwise("")

    def replaced(pieces: Column) -> Column:
        covered = _before_each(F.transform(spans, lambda s: s["end"]), F.greatest)
        gaps = F.zip_with(spans, covered, lambda s, at: F.struct(at.alias("from"), s["start"].alias("to")))
        apart = F.filter(gaps, lambda g: g["to"] >= g["from"])
        kept = F.transform(apart, lambda g: F.concat(cut(pieces, g["from"], g["to"]), F.lit("[SECRET]")))
        return F.concat(F.array_join(kept, ""), cut(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(spans) > 0, _let(pieces, replaced)).otherwise(text)


def _listed(spans: Column) -> Column:
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their places, and all places."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    scanned = scan_texts(docs, f"{new_run_folder(spark, 'secret_ledger')}/ledger")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return scanned.select(
        "doc_id",
        *(of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
