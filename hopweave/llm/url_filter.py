"""URL allowlist and blocklist filtering in a single scan, without a join.

Each URL is expanded into a few candidate rule keys. The candidate keys of all pages form the
universe of a Bloom filter cascade, which then gives an exact membership test for each key.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.bloom_cascade import BloomCascade

VERDICTS = ("allow", "block")

# Maximum number of distinct (verdict, host label count, path length) combinations in the rules.
MAX_RULE_SHAPES = 10_000


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict`` of
    allow or block. A rule matches its host and all subdomains when its path is a prefix of the URL
    path. The longest match takes precedence, with ties resolved to block. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host is the part of ``url`` from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null
    or has no ``://``. Every row of ``pages`` is classified, including duplicates and rows with a
    null ID. Rules without a host are ignored, and rules without a path match every path.
    """
    rules = rules.filter("host != ''").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    candidates = _candidate_rules(_collect_rule_shapes(rules, default))
    cascade = BloomCascade.build(
        listed=rules.select(
            _rule_key(F.col("verdict"), F.concat("host", "path")).alias("key")
        ),
        universe=urls.select(F.inline(candidates)).select(
            _rule_key(F.col("verdict"), F.col("rule")).alias("key")
        ),
    )
    matches = F.filter(
        candidates, lambda x: cascade.contains(_rule_key(x["verdict"], x["rule"]))
    )
    return urls.withColumn("best", F.array_max(matches)).select(
        *urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _rule_key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def _collect_rule_shapes(rules: DataFrame, default: str) -> Column:
    """Validate rules and return their distinct (``verdict``, host ``labels``, path ``length``)."""
    shape = ("verdict", F.size(F.split("host", r"\.")), F.length("path"))
    is_valid = F.col("path").rlike(r"\A(/|\z)") & ~F.col("host").contains("/")
    shapes = rules.select(*shape, is_valid).distinct().take(MAX_RULE_SHAPES + 1)
    if len(shapes) > MAX_RULE_SHAPES:
        raise ConfigurationError(
            "the rules have too many different lengths; split the list"
        )
    if not {default, *(shape.verdict for shape in shapes)} <= set(VERDICTS):
        raise ConfigurationError("a verdict must be allow or block")
    if not all(shape[-1] for shape in shapes):
        raise ConfigurationError(
            "a rule's path must start with a slash, and its host hold none"
        )
    shapes_sql = ", ".join(
        f"('{verdict}', {num_labels}, {path_length})"
        for verdict, num_labels, path_length, _ in shapes
    )
    return F.expr(f"array({shapes_sql})").cast(
        "array<struct<verdict:string, labels:int, length:int>>"
    )


def _candidate_rules(shapes: Column) -> Column:
    """Build the rule of each shape that would match the URL. The largest struct takes precedence."""

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        rule = F.concat(domain, F.left("path", shape["length"]))
        return F.struct(
            F.length(rule).alias("length"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["length"] <= F.length("path")
    )
    return F.transform(applicable_shapes, build_candidate)
