"""Classify URLs by a block list of any size and a small rule set, using only built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from tillroll.llm.support.grouping import salted_left_join
from tillroll.llm.support.staging import stage
from tillroll.llm.urls import canonicalise_url, extract_host, extract_path
from tillroll.runtime.execution import prevent_filter_pushdown

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and its subdomains, with a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `listed`, `rule` and `verdict` to every row; both tables need a `url`.

    `listed` is true if the canonical URL matches that of a `block_list` entry. A Bloom filter of
    the list rules out most rows without a shuffle. Only candidate matches are shuffled into an
    exact hash join with the list, which removes false positives.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, `rule` is null and the URL is blocked if it is listed.

    A URL that is null or has no `://` has an empty host and path, is never listed and is allowed.
    Such entries in the block list are ignored, as are duplicate entries. Pages are not
    deduplicated. An input column with the same name as an output column is replaced.
    """
    entries = block_list.select(
        canonicalise_url(F.col("url").cast("string")).alias("canonical")
    )
    entries = stage(entries.distinct()).dropna()
    bloom_filter = BlockedBloomFilter.of(entries, "canonical", max_filter_bytes)

    url = F.col("url").cast("string")
    packed = pages.select(
        F.struct("*").alias("row"), canonicalise_url(url).alias("canonical")
    )
    probed = bloom_filter.probe(
        prevent_filter_pushdown(packed, ["canonical"]), "canonical", "possible"
    )
    unlisted = probed.filter("NOT possible").select("row", F.lit(False).alias("listed"))
    candidates = stage(
        probed.filter("possible").withColumn("spread", F.monotonically_increasing_id())
    )
    checked_candidates = salted_left_join(
        candidates,
        entries.withColumn("found", F.lit(True)),
        ["canonical"],
        spread_by=["spread"],
    ).select("row", F.col("found").isNotNull().alias("listed"))

    input_columns = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != "listed"
    ]
    annotated = unlisted.union(checked_candidates).select(*input_columns, "listed")
    annotated = annotated.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    with_rule = annotated.withColumn("rule", _first_matching_rule(rules))
    default_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return with_rule.withColumns(
        {
            "rule": F.col("rule.name"),
            "verdict": F.coalesce("rule.verdict", default_verdict),
        }
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in reversed(sorted_rules)
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
