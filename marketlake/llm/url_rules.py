"""Allow and block rules for page addresses, all tried at once.

A rule names a host, which stands for its subdomains too, and how the path must
begin. ``*`` in a rule stands for any characters, in the host for any but a
slash. All rules are laid side by side in the bits of one long integer: a bit
is set while the address read so far fits the rule up to that character, so
one shift and two masks per character move every rule on (Shift-And with
loops for the wildcards). Time grows with the length of the address and
hardly with the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.raw import read_raw

# Scheme, then the host up to a slash, question mark or hash, then the path up to one of the last two.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # "allow" or "block"
    host: str  # in lower case; empty: every host
    path: str  # begins with a slash

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


PAGE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def by_precedence(rules: Sequence[UrlRule]) -> list[UrlRule]:
    """Longest rule first; of equally long ones, those that block first."""
    return sorted(rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)))


class UrlMatcher:
    """Finds the first of ``rules`` that an address fits."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.starts = self.loops = self.path_loops = self.ends = 0
        self.accepts: dict[str, int] = {}
        self.rule_at: dict[int, int] = {}  # by the position of a rule's last bit
        bit = 0
        for number, rule in enumerate(rules):
            if not rule.path.startswith("/") or "/" in rule.host:
                raise ValueError(f"not a host and a path: {rule}")
            # The first bit stays set while the host is read, so the rule also fits every subdomain.
            self.starts |= 1 << bit
            self.loops |= 1 << bit
            host = f".{rule.host}" if rule.host else ""
            for at, character in enumerate(host + rule.path):
                if character == "*":
                    self.loops |= 1 << bit
                    self.path_loops |= (at >= len(host)) << bit
                    continue
                bit += 1
                self.accepts[character] = self.accepts.get(character, 0) | 1 << bit
            self.ends |= 1 << bit
            self.rule_at[bit] = number
            bit += 1

    def first(self, host: str, path: str) -> int | None:
        """Number of the first rule that fits, or None."""
        state, fitting = self.starts, 0
        for character in f".{host}{path}":
            loops = self.path_loops if character == "/" else self.loops
            state = (state << 1) & self.accepts.get(character, 0) | state & loops
            if not state:
                break
            fitting |= state & self.ends
        # Rules that come first own the lower bits.
        return self.rule_at[(fitting & -fitting).bit_length() - 1] if fitting else None


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = PAGE_RULES,
    otherwise: str = "allow",
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row, repeated rows included.

    The longest fitting rule decides; ``rule`` is null and the verdict
    ``otherwise`` if none fits. A null address, or one without ``://``, has an
    empty host and path. Other columns of ``pages`` are neither read nor
    returned.
    """
    ordered = by_precedence(rules)

    @F.pandas_udf("int")
    def deciding_rule(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        matcher = UrlMatcher(ordered)
        for hosts, paths in batches:
            yield pd.Series([matcher.first(*address) for address in zip(hosts, paths, strict=True)], dtype="Int32")

    def of_rule(values: list[str]):
        return F.get(F.array(*map(F.lit, values)) if values else F.array().cast("array<string>"), F.col("_rule"))

    host, path = (F.coalesce(F.regexp_extract(F.col(url).cast("string"), ADDRESS, part), F.lit("")) for part in (1, 2))
    addresses = pages.select(
        F.col(key).alias("page_id"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    return addresses.withColumn("_rule", deciding_rule("host", "path")).select(
        "page_id",
        "host",
        "path",
        of_rule([str(rule) for rule in ordered]).alias("rule"),
        F.coalesce(of_rule([rule.verdict for rule in ordered]), F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decided."""
    return judge_urls(read_raw(spark, source_dir, "pages"))
