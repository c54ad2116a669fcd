"""Blocking or allowing pages by their URL: listed sites first, mined token rules for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import in_row, out_of_row
from blobshift.llm.line_dedup import LOWER, UPPER

RULES = "tokens array<string>, verdict string, confidence double, support double"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, sites: Sequence[tuple[str, str]]) -> Column:
    """The longest entry of ``sites`` that fits, as a struct of ``rule`` and ``verdict``, or null.

    ``sites`` is a list written by hand of (entry, verdict), such as
    ``("example.net/en/", "allow")``. An entry fits its host and all
    subdomains where the URL's path starts with the entry's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for entry, verdict in sorted(sites, key=lambda s: (len(s[0]), s[0])):
        name, slash, rest = entry.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(entry).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """The distinct words of a URL: its host's labels and the words of its path.

    Numbers are left out, since they name single pages.
    """
    labels = F.transform(F.split(host, r"[.:@]"), lambda t: F.concat(F.lit("host "), t))
    words = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[^\p{L}\p{N}]+"), lambda t: F.concat(F.lit("path "), t))
    named = F.filter(F.concat(labels, words), lambda t: ~t.rlike(r"^(host|path) \d*$"))
    return F.array_sort(F.array_distinct(named))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    max_tokens: int = 12,
) -> DataFrame:
    """Token combinations that tell a verdict, mined by FP-growth.

    ``labelled`` has ``tokens`` and ``verdict``. A rule holds where at least
    ``min_support`` of the labelled URLs have its tokens and its verdict, and
    ``min_confidence`` of those that have its tokens have its verdict. A URL
    is mined by its ``max_tokens`` most common tokens, as its combinations
    double with each. Returns ``tokens``, ``verdict``, ``confidence`` and
    ``support``; no rows if there are no labelled URLs.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("verdict").isNotNull()).select(
        F.col("tokens"), F.concat(F.lit("verdict "), "verdict").alias("verdict")
    )
    sets = known.groupBy("tokens", "verdict").count()
    total = sets.agg(F.sum("count")).first()[0]
    if not total:
        return spark.createDataFrame([], RULES)
    common = (
        sets.select(F.explode("tokens").alias("token"), "count").groupBy("token").agg(F.sum("count").alias("n"))
        .where(F.col("n") >= min_support * total)
    )
    ranked = (
        sets.select("tokens", F.explode("tokens").alias("token")).distinct().join(common, "token")
        .groupBy("tokens")
        .agg(F.sort_array(F.collect_list(F.struct("n", "token")), asc=False).alias("ranked"))
    )
    baskets = known.join(ranked, "tokens").select(
        F.concat(F.slice("ranked.token", 1, max_tokens), F.array("verdict")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    about = F.col("consequent")[0]
    only_tokens = F.forall("antecedent", lambda t: ~t.startswith("verdict "))
    return model.associationRules.where(about.startswith("verdict ") & only_tokens).select(
        F.array_sort("antecedent").alias("tokens"),
        F.regexp_replace(about, "^verdict ", "").alias("verdict"),
        "confidence",
        "support",
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The best of ``rules`` for each distinct ``tokens`` of ``token_sets`` that any rule fits.

    An inverted index finds the rules: each is filed under its rarest token
    and only compared with the sets that have it. The highest confidence wins,
    then support, then the longer rule; ``block`` wins a tie.
    """
    filed = rules.select(F.explode("tokens").alias("token"), F.struct("*").alias("rule"))
    rarity = filed.groupBy("token").agg(F.max("rule.support").alias("most"))
    index = (
        filed.join(rarity, "token").groupBy("rule").agg(F.min_by("token", F.struct("most", "token")).alias("token"))
    )
    sets = token_sets.select("tokens").distinct()
    order = F.struct("rule.confidence", "rule.support", F.size("rule.tokens"), "rule.verdict", "rule.tokens")
    return (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("rule.tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by("rule", order).alias("mined"))
    )


def judge_urls(pages: DataFrame, sites: Sequence[tuple[str, str]], default: str = "allow", **mining) -> DataFrame:
    """A verdict for every row of ``pages`` by its ``url``.

    URLs that an entry of ``sites`` fits take its verdict. They are also the
    labelled examples from which token rules are mined (see ``mine_rules``)
    for the other URLs; where no rule fits, the verdict is ``default``.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (the
    entry that fitted, else null), ``verdict``, and ``mined_tokens`` and
    ``confidence`` of the mined rule where one decided. A URL that is null or
    has no ``://`` has an empty host and path.
    """
    parts = in_row(pages, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("listed", listed(F.col("host"), F.col("path"), sites)).withColumn(
        "tokens", tokens_of(F.col("host"), F.col("path"))
    )
    rules = mine_rules(judged.select("tokens", F.col("listed.verdict").alias("verdict")), **mining)
    open_sets = judged.where(F.col("listed").isNull()).select("tokens")
    found = judged.join(match_rules(open_sets, rules), "tokens", "left")
    mined = F.when(F.col("listed").isNull(), F.col("mined"))
    return out_of_row(
        found,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", "mined.verdict", F.lit(default)),
        mined_tokens=mined.getField("tokens"),
        confidence=mined.getField("confidence"),
    )
