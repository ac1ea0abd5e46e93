"""Match URLs against rule lists without evaluating every rule on every URL.

Each rule is indexed by one literal token that all its matches contain, choosing the least frequent among the URLs. An
equi-join on a URL's tokens retrieves its candidate rules, and only their regular expressions are evaluated.
Everything runs in the JVM, and the rules are a DataFrame, so a list can scale to millions of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.names import unique_column_name
from surveymart.functions.text import ColumnOrName
from surveymart.llm.batches import with_fields
from surveymart.operators.joins import skew_safe_join
from surveymart.storage.scratch import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Rules without a complete token are indexed by this one, which is added to every URL.
_CATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``host``, ``path`` and ``verdict``, naming each by its host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's. A null path is treated as empty.
    """
    host = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    path_regex = F.when(path == "", F.lit(r"(?:/|\z)")).otherwise(_escape_regex(path))
    return sites.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.lit("site").alias("rule_kind"),
        F.concat(F.lit(r"\A(?:[^/]*\.)?"), _escape_regex(host), path_regex).alias(
            "regex"
        ),
        # Exclude an unterminated last token, since it may be only a prefix of the URL's token.
        _extract_tokens(
            F.concat(host, F.lit("/"), path), "[a-z0-9]++(?=[^a-z0-9])"
        ).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``pattern`` and ``verdict`` that match anywhere in host and path, ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches the start, the end or one character that is not an ASCII letter or digit.
    """
    regex = F.regexp_replace("pattern", r"[\p{Punct}&&[^*^]]", r"\\$0")
    for wildcard, replacement in (("*", ".*"), ("^", r"(?:[^a-z0-9]|\A|\z)")):
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    return patterns.select(
        F.col("pattern").alias("rule"),
        "verdict",
        F.lit("pattern").alias("rule_kind"),
        F.concat(F.lit("(?is)"), regex).alias("regex"),
        _extract_tokens("pattern", "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])").alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its top-priority matching ``rule`` and ``rule_kind``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and the path from
    there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. Site rules take precedence
    over pattern rules; ties go to the longest rule, then ``block`` over ``allow``, then the name that sorts last. If no
    rule matches, the rule is null and the verdict is ``default``. Rules with a null name or verdict are ignored. The
    row count is preserved.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    address = F.concat("host", "path")
    addresses = materialize(
        pages.select(address.alias("address")).distinct(), "addresses"
    )
    tokens = addresses.withColumn(
        "token",
        F.explode(
            F.array_append(_extract_tokens("address", "[a-z0-9]+"), _CATCH_ALL_TOKEN)
        ),
    )
    candidates = skew_safe_join(
        tokens, build_rule_index(rules, tokens), {"token": "token"}
    )

    decision_col = unique_column_name(pages, "decision")
    precedence = F.struct(
        F.col("rule_kind") == "site", F.length("rule"), "verdict", "rule"
    )
    decisions = (
        candidates.filter(F.regexp_like("address", F.col("regex")))
        .groupBy("address")
        .agg(
            F.max_by(F.struct("rule", "rule_kind", "verdict"), precedence).alias(
                decision_col
            )
        )
    )
    annotated = with_fields(
        skew_safe_join(pages, decisions, {"address": address}, "left"),
        F.col(decision_col),
    )
    return annotated.withColumn("verdict", F.coalesce("verdict", F.lit(default))).drop(
        decision_col
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token``, based on row counts in ``tokens``."""
    columns = ["rule", "rule_kind", "verdict", "regex"]
    rule_tokens = rules.dropna(subset=columns).select(
        *columns, F.explode_outer("tokens").alias("token")
    )
    with_counts = skew_safe_join(
        rule_tokens, tokens.groupBy("token").count(), {"token": "token"}, "left"
    )
    rarest_token = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    return with_counts.groupBy(*columns).agg(
        F.coalesce(rarest_token, F.lit(_CATCH_ALL_TOKEN)).alias("token")
    )


def _lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: ColumnOrName, token_pattern: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            _lower_ascii(text), F.lit(f"(?<![a-z0-9]){token_pattern}"), 0
        )
    )
