"""Allow or block URLs by host and path rules, without joining the corpus to the rules.

Each rule that could match a URL is encoded as a lookup key such as ``block example.com/de/``. The keys of all URLs
form the universe of a Bloom filter cascade, which gives an exact membership test against the rule set.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.llm.cascade import build_cascade
from auditmarts.llm.runtime import unique_column_name, with_struct_fields
from auditmarts.operators.joins import lookup_join

VERDICTS = ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_rules: int = 10**7,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and the ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. Block rules take precedence on ties. Host matching is ASCII case-insensitive,
    and any port or user name is part of the host. If no rule matches, the verdict is ``default``. A URL that is null
    or lacks ``://`` has an empty host and path. A null rule path is treated as empty; rules without a host or a valid
    verdict are ignored. Rows are evaluated independently. The four output columns replace existing columns of the
    same name, and all others pass through.

    The cascade is broadcast to every executor and uses about five bytes per rule. With more than
    ``max_cascade_rules`` rules, this falls back to a join that gives the same result.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    valid_rules = rules.where(
        F.col("verdict").isin(*VERDICTS)
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )
    rule_count, shapes = valid_rules.agg(F.count("*"), F.collect_set(shape)).first()
    rule_keys = valid_rules.select(
        F.concat("verdict", F.lit(" "), host, path).alias("key")
    )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = _ascii_lower(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    ), F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.withColumns(dict(zip(("host", "path"), parts)))
    lookup_keys = _build_lookup_keys(sorted(shapes))
    matches_col = unique_column_name(parsed_pages, "fitting")
    universe = parsed_pages.select("host", "path", F.explode(lookup_keys).alias("key"))
    if rule_count <= max_cascade_rules:
        matched = parsed_pages.withColumn(
            matches_col,
            build_cascade(rule_keys, universe).listed_among(
                pages.sparkSession, lookup_keys
            ),
        )
    else:
        matches_by_url = lookup_join(
            universe, rule_keys.distinct(), "key", "left_semi"
        ).groupBy("host", "path")
        matched = lookup_join(
            parsed_pages,
            matches_by_url.agg(F.collect_set("key").alias(matches_col)),
            ["host", "path"],
        )
    best_match = F.array_max(F.transform(matches_col, _parse_ranked_rule))
    outcome = F.struct(
        best_match["rule"].alias("rule"),
        F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict"),
    )
    return with_struct_fields(matched, outcome).drop(matches_col)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup keys for each rule shape, given as (host label count, path length)."""

    def build_keys_for_shape(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.array(
            *(
                F.concat(F.lit(f"{verdict} "), suffix, F.left("path", shape[1]))
                for verdict in VERDICTS
            )
        )

    shapes_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    return F.array_distinct(F.flatten(F.transform(shapes_array, build_keys_for_shape)))


def _parse_ranked_rule(key: Column) -> Column:
    parts = F.split(key, " ", 2)
    return F.struct(
        F.length(parts[1]).alias("length"),
        parts[0].alias("verdict"),
        parts[1].alias("rule"),
    )
