"""URL allow/block classification using only built-in Spark functions and MLlib.

Explicit rules take precedence. URLs that match no rule are classified by logistic regression on
hashed character n-grams of the host and path. The weights are embedded in the query plan, so
classification is a single projection with no shuffle and is unaffected by host skew.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    get,
    lit,
    lower,
    parse_json,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from linewright.llm.learning import bounded_sample
from linewright.llm.records import named, pack_rows, unpack_rows
from linewright.sources.scratch import pin

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 15

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no `://`."""
    return _url_part(url, 2)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight for each of the `HASH_BUCKETS` n-gram buckets."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 50_000,
        reg_param: float = 0.002,
        seed: int = 42,
    ) -> UrlModel:
        """Train on up to `max_examples` rows with columns `url` and `blocked` (boolean).

        Rows with a null in either column are dropped. If only one class is present, the model
        always predicts that class. With no examples, it allows every URL.
        """
        non_null = labelled.select(
            "url", col("blocked").cast("int").alias("label")
        ).dropna()
        sample = bounded_sample(non_null, max_examples, seed)
        buckets = _ngram_buckets(url_host(col("url")), url_path(col("url")))
        examples = pin(
            sample.select("label", buckets.cast("array<string>").alias("grams"))
        )
        classes = examples.agg(collect_set("label")).first()[0]
        if len(classes) < 2:
            return cls((0.0,) * HASH_BUCKETS, 1.0 if classes == [1] else -1.0)

        vectorizer = CountVectorizer(inputCol="grams", outputCol="features").fit(
            examples
        )
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40
        )
        model = regression.fit(vectorizer.transform(examples))
        coefficients = dict(
            zip(map(int, vectorizer.vocabulary), model.coefficients, strict=True)
        )
        weights = (
            round(float(coefficients.get(bucket, 0)), 4)
            for bucket in range(HASH_BUCKETS)
        )
        return cls(tuple(weights), round(model.intercept, 4))

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL with this host and path should be blocked."""
        weights = _large_literal(self.weights, "array<double>")
        logit = aggregate(
            _ngram_buckets(host, path),
            lit(self.intercept),
            lambda acc, bucket: acc + get(weights, bucket),
        )
        return 1 / (1 + exp(-logit))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` (null if none matches), `verdict` and `block_probability`.

    `rules` maps patterns such as `example.net/en/` to `ALLOW` or `BLOCK`. A rule matches on host
    (including subdomains) and path prefix. The longest match takes precedence, with ties going to
    `BLOCK`. If no rule matches, the URL is blocked when its probability exceeds `threshold`.

    Null URLs and URLs without `://` are scored with an empty host and path. Long URLs are not
    truncated. Rows are classified independently, so duplicate rows, nulls in other columns and
    empty input need no special handling.
    """
    url = named(url_column).cast("string")
    parsed = pack_rows(pages, url_host(url).alias("host"), url_path(url).alias("path"))
    host, path = col("host"), col("path")
    scored = parsed.withColumns(
        {
            "fit": _best_matching_rule(host, path, rules or {}),
            "risk": model.block_probability(host, path),
        }
    )
    prediction = when(col("risk") > threshold, BLOCK).otherwise(ALLOW)
    return unpack_rows(
        scored,
        host=host,
        path=path,
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", prediction),
        block_probability=col("risk"),
    )


def _best_matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    entries = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    ):
        domain, slash, rest = rule.partition("/")
        suffix = f".{domain.lower()}"
        prefix = slash + rest
        entries.append(
            {"rule": rule, "verdict": rules[rule], "suffix": suffix, "prefix": prefix}
        )
    schema = (
        "array<struct<rule: string, verdict: string, suffix: string, prefix: string>>"
    )
    dotted_host = concat(lit("."), host)
    matching_rules = F.filter(
        _large_literal(entries, schema),
        lambda entry: dotted_host.endswith(entry["suffix"])
        & path.startswith(entry["prefix"]),
    )
    return get(matching_rules, 0)


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the distinct hash buckets of host and path n-grams, which share one feature space."""
    padded_parts = [concat(lit("^"), lower(part), lit("$")) for part in (host, path)]
    # A lookahead extracts overlapping n-grams in one pass; `substring` would rescan for each one.
    ngrams = [
        regexp_extract_all(part, lit(f"(?s)(?=(.{{{length}}}))"))
        for part in padded_parts
        for length in NGRAM_LENGTHS
    ]
    return array_distinct(
        transform(concat(*ngrams), lambda g: pmod(F.hash(g), HASH_BUCKETS))
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _large_literal(value: object, data_type: str) -> Column:
    """Build a large literal from a single JSON string that the optimizer parses once."""
    return parse_json(lit(json.dumps(value))).cast(data_type)
