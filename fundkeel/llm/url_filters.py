"""Allowing and blocking URLs by a list of any size, with equality joins only.

A URL is expanded into every host suffix and path prefix that a rule could spell. Those meet the rules on a few bytes of
their SHA-256 digest, and only the hits are compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.frames import materialize
from fundkeel.operators.salting import HotKeys

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return _lower_case(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """For each row: itself as ``page``, the ``host`` and ``path`` of its ``url``, the winning ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path starts
    with its own. The longest rule wins, then the one with the longer host, then ``block``. Where none fits, the rule is
    null and the verdict is ``default``.

    A null URL, like one without ``://``, has an empty host and path. A rule with a null path fits every path, and one
    without a host or verdict is ignored. Repeated rows are each judged, and other columns travel inside ``page``.
    """
    rules = rules.select(
        _lower_case("host").alias("host"), *named(path="coalesce(path, '')"), "verdict"
    ).filter("host != '' AND verdict IS NOT NULL AND left(path, 1) IN ('', '/')")
    located = pages.select(
        F.struct("*").alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    located = located.withColumn("address", F.concat("host", "path"))

    expressions = _expand_candidate_rules(
        located.select("address", "host", "path").distinct(), rules
    )
    # As a table of their own, a few rules are broadcast, and with many the join is split on a prefix like that of com/.
    buckets = materialize(_bucket_rules(rules, prefix_bytes), "rules")
    hits = expressions.withColumn(
        "prefix", _digest("rule").substr(1, prefix_bytes)
    ).join(buckets, "prefix")
    confirmed = hits.select(
        "*",
        F.inline(
            F.filter("bucket", lambda listed: listed["digest"] == _digest("rule"))
        ),
    )
    winners = confirmed.groupBy("address").agg(
        *named(winner="max(struct(length(rule), labels, rule, verdict))")
    )
    judged = HotKeys("address", located).lookup(located, "string(page)", winners)
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return judged.select(
        "page", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _lower_case(text: str | Column) -> Column:
    return F.coalesce(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def _digest(expression: str | Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _bucket_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """The distinct rules under each hash prefix. Only colliding hashes share a bucket."""
    verdict = "IF(bool_or(verdict = 'block'), 'block', min(verdict))"
    distinct = rules.groupBy(_digest(F.concat("host", "path")).alias("digest")).agg(
        *named(verdict=verdict)
    )
    prefix = F.col("digest").substr(1, prefix_bytes).alias("prefix")
    return distinct.groupBy(prefix).agg(
        *named(bucket="collect_list(struct(digest, verdict))")
    )


def _expand_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each address with every ``rule`` that would fit it, cut only at the lengths that occur in the list."""
    label_count = "size(split(host, '[.]'))"
    # Each of these two sets has no more members than the longest rule has characters.
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.expr(label_count)), F.collect_set(F.length("path"))
    ).first()

    def up_to(lengths: list[int], limit: str) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(lengths)).cast("array<int>"),
                lambda length: length <= F.expr(limit),
            )
        )

    cuts = addresses.withColumn("labels", up_to(label_counts, label_count))
    cuts = cuts.withColumn("characters", up_to(path_lengths, "length(path)"))
    rule = "substring_index(host, '.', -labels) || left(path, characters)"
    return cuts.select("address", "labels", *named(rule=rule))
