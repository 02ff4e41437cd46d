"""Personal data, found by fixed formats and then by the contexts in which those formats occur.

The seeds are the matches of the formats, and the secrets that are beyond doubt. Every mention of an
identifier yields lexical patterns, such as ``call me <number>``, and patterns and identifiers form
a bipartite graph. As in Snowball (Agichtein and Gravano, 2000), a pattern is trusted if the
identifiers that it touches are known to be of one kind, and few of them fail that kind's check. The
unknown identifiers of trusted patterns become known, and vouch for further patterns in the next
iteration. All of it is done with built-in expressions, joins and aggregates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.corpus import evaluate_once, deduplicate_by_id, select_texts
from hopweave.operators.skew import find_hot_keys, salted_lookup_join
from hopweave.storage import materialize


@dataclass(frozen=True)
class IdentifierFormat:
    """A regular expression, and the check that a match must pass."""

    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = F.split(value, "[^0-9]+")
    return (F.size(parts) == 4) & F.forall(
        parts, lambda part: part.try_cast("int") <= 255
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive repeats change no match. They keep the search linear, and off the
# stack, in a long run of letters or digits.
FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": IdentifierFormat(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": IdentifierFormat(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# What could be an identifier: groups of digits, an address with its @ spelled out, or a token of
# six or more characters that holds a digit or an @.
OBFUSCATED_AT = r"[\[(]at[\])]"
CANDIDATE = "|".join(
    [
        r"(?<![\p{L}\p{N}])[(+]?[0-9][0-9 ()./-]{4,}[0-9](?![\p{L}\p{N}@])",
        rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++ ?{OBFUSCATED_AT} ?[\w.-]*\w",
        r"(?<![\p{L}\p{N}@._%+-])(?=[\p{L}._%+-]*+[0-9@])[\p{L}\p{N}@._%+-]{5,}[\p{L}\p{N}]",
    ]
)

# What a candidate must pass to be of a kind, however it is written. Other kinds take any.
KIND_VALIDATORS = {
    "email": lambda value: value.rlike(f"@|{OBFUSCATED_AT}"),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: F.length(_extract_digits(value)).between(6, 15),
}

# A candidate is a secret beyond doubt if it has the published prefix of an access key, or if it is
# long, mixes letters with digits, and is assigned in quotes to a name that says so.
KEY_PREFIX = r"\A(AKIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[abp]-)[\w-]{16}"
LONG_ALPHANUMERIC_TOKEN = r"\A(?=.*[A-Za-z])(?=.*[0-9])[\w+.-]{20}"
QUOTED_ASSIGNMENT = (
    r"""(?i)((api|access|private).?key|password|secret|token)["']? *[:=] *["']\z"""
)

# Patterns use the words within this many characters of an identifier.
CONTEXT_CHARACTERS = 48

# How much an unknown identifier counts against a pattern: less if that fixes its exact shape. One
# of another kind counts 1, and so does one that fails the check of the pattern's kind.
LOOSE_UNCERTAINTY = 0.25
STRICT_UNCERTAINTY = 0.02

# Trusted patterns must match a value at least this often per mention of it. Otherwise one stray
# mention of a common date or version would mark all the others.
MIN_MATCHES_PER_MENTION = 0.2


@dataclass(frozen=True)
class Findings:
    """What was found, and why.

    Attributes:
        spans: ``doc_id``, ``kind``, ``start`` and ``end`` in code points from 0 with the end
            exclusive, whether the span was ``inferred`` rather than matched, and a ``confidence``.
        patterns: The ``pattern``, ``kind`` and ``confidence`` of the patterns trusted at the end.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.7,
) -> Findings:
    """Find identifiers in the ``text`` of documents.

    Each format takes its leftmost non-overlapping matches and drops those that fail its check.
    Matches of different formats may overlap. An inferred span overlaps none of them, and passes the
    check of its kind. Secrets have no format, so they are always inferred. ``seeds`` may list
    further known identifiers as ``kind`` and ``value``, also of kinds of their own.

    A pattern's support counts distinct identifiers, so copies of a document add none. Ties between
    kinds go to the one that sorts last. Rows that share a ``doc_id`` count once, see
    ``one_per_id``.
    """
    if iterations < 1 or not 0 < min_confidence < 1:
        raise ConfigurationError(
            "give at least one iteration and a confidence between 0 and 1"
        )
    mentions = materialize(
        _extract_mentions(
            select_texts(deduplicate_by_id(docs.select("doc_id", "text")))
        )
    )
    matched = mentions.filter("kind IS NOT NULL")
    unmatched = mentions.filter("kind IS NULL")

    secrets = unmatched.filter(_is_obvious_secret()).select("value", F.lit("secret"))
    known = matched.select("value", "kind").union(secrets)
    if seeds is not None:
        known = known.union(seeds.select("value", "kind").dropna())
    known = known.groupBy("value").agg(
        F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    known = materialize(known)
    graph = _PatternGraph(mentions)
    for _ in range(iterations):
        patterns = graph.score_patterns(known).filter(
            F.col("confidence") >= min_confidence
        )
        discovered = materialize(
            graph.score_values(patterns).join(known, "value", "left_anti")
        )
        if discovered.isEmpty():
            break
        known = known.unionByName(discovered)

    certain = matched.withColumns({"confidence": F.lit(1.0), "inferred": F.lit(False)})
    inferred = salted_lookup_join(unmatched.drop("kind"), known, ["value"])
    spans = certain.unionByName(inferred.withColumn("inferred", F.lit(True)))
    return Findings(
        spans.select("doc_id", "kind", "start", "end", "inferred", "confidence"),
        patterns,
    )


class _PatternGraph:
    """The distinct pairs of a ``pattern`` and a ``value``, with the kinds ``ruled_out``."""

    def __init__(self, mentions: DataFrame):
        value = F.col("value")
        failed = (
            F.when(check(value), None).otherwise(kind)
            for kind, check in KIND_VALIDATORS.items()
        )
        mentions = mentions.withColumn("ruled_out", F.array_compact(F.array(*failed)))
        edges = mentions.select("value", "ruled_out", F.inline(_context_patterns()))
        self.edges = materialize(
            edges.filter(F.isnotnull("pattern")).groupBy(edges.columns).count()
        )
        self.values = mentions.groupBy("value").agg(F.count("*").alias("mentions"))
        self.hot_values, self.hot_patterns = find_hot_keys(
            self.edges, ["value"], ["pattern"]
        )

    def score_patterns(self, known: DataFrame) -> DataFrame:
        """Each pattern's likeliest ``kind``, with that kind's smoothed share of the evidence."""
        labelled = salted_lookup_join(
            self.edges, known, ["value"], "left", self.hot_values
        )

        def evidence_on(kind: str) -> Column:
            is_open = F.isnull("kind") & ~F.array_contains("ruled_out", kind)
            return F.sum(F.when(is_open, F.col("doubt")).otherwise(1.0)).alias(
                f"on_{kind}"
            )

        by_kind = labelled.groupBy("pattern", "kind").agg(
            _round_confidence(F.sum("confidence")).alias("support"),
            *map(evidence_on, [*KIND_VALIDATORS, "other"]),
        )
        likeliest = F.max(F.struct("support", "kind"))["kind"]
        evidence = F.sum("on_other")
        for kind in KIND_VALIDATORS:
            evidence = F.when(likeliest == kind, F.sum(f"on_{kind}")).otherwise(
                evidence
            )
        return by_kind.groupBy("pattern").agg(
            likeliest.alias("kind"),
            _round_confidence(F.max("support") / (evidence + 1)).alias("confidence"),
        )

    def score_values(self, patterns: DataFrame) -> DataFrame:
        """Each value's likeliest ``kind``, with the chance that not all of its patterns err."""
        vouched = salted_lookup_join(
            self.edges, patterns, ["pattern"], hot=self.hot_patterns
        )
        vouched = vouched.filter(~F.array_contains("ruled_out", F.col("kind")))
        by_kind = vouched.groupBy("value", "kind").agg(
            _round_confidence(1 - F.product(1 - F.col("confidence"))).alias(
                "confidence"
            ),
            F.sum("count").alias("matches"),
        )
        is_typical = F.col("matches") / F.col("mentions") >= MIN_MATCHES_PER_MENTION
        by_kind = by_kind.join(self.values, "value").filter(is_typical)
        return by_kind.groupBy("value").agg(
            F.max(F.struct("confidence", "kind"))["kind"].alias("kind"),
            F.max("confidence").alias("confidence"),
        )


def _round_confidence(confidence: Column) -> Column:
    """Rounded, so that the order of a sum cannot move it across the threshold."""
    return F.round(confidence, 9)


def _is_obvious_secret() -> Column:
    value, before = F.col("value"), F.col("before")
    return value.rlike(KEY_PREFIX) | (
        before.rlike(QUOTED_ASSIGNMENT) & value.rlike(LONG_ALPHANUMERIC_TOKEN)
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """The valid matches with their ``kind``, and without one the candidates clear of them."""
    searches = [(F.lit(kind), form.pattern) for kind, form in FORMATS.items()]
    searches.append((F.lit(None).cast("string"), CANDIDATE))
    found = F.flatten(
        F.array_compact(F.array(*(_find_matches(*search) for search in searches)))
    )
    matches = texts.filter(F.col("text").rlike(f"[0-9@]|{OBFUSCATED_AT}"))
    matches = matches.select("doc_id", F.inline(found)).repartition("doc_id")

    in_doc = Window.partitionBy("doc_id")
    in_search = Window.partitionBy("doc_id", "kind").orderBy("number")
    placed = matches.withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(in_search)
    )
    placed = placed.withColumn("start", F.col("end") - F.length("value"))

    valid = F.when(F.isnull("kind"), True)
    for kind, form in FORMATS.items():
        valid = valid.when(F.col("kind") == kind, form.is_valid(F.col("value")))
    is_match = F.isnotnull("kind")
    earlier_end = F.max(F.when(is_match, F.col("end"))).over(in_doc.orderBy("start"))
    later_start = F.min(F.when(is_match, F.col("start"))).over(
        in_doc.orderBy(F.desc("start"))
    )
    overlaps = (earlier_end > F.col("start")) | (later_start < F.col("end"))
    marked = placed.filter(valid).withColumn("overlaps", overlaps)
    return marked.filter("kind IS NOT NULL OR overlaps IS NOT TRUE").select(
        "doc_id", "kind", "value", "start", "end", "before", "after"
    )


def _find_matches(kind: Column, pattern: str) -> Column:
    """The matches in ``text``, each with the length of the ``gap`` before it; null if none."""

    def describe(value: Column, number: Column, gaps: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            number.alias("number"),
            value.alias("value"),
            F.length(gaps[number]).alias("gap"),
            F.right(gaps[number], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[number + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    def describe_all(values: Column) -> Column:
        described = evaluate_once(
            F.split("text", pattern),
            lambda gaps: F.transform(
                values, lambda value, number: describe(value, number, gaps)
            ),
        )
        return F.when(F.size(values) > 0, described)

    return evaluate_once(F.regexp_extract_all("text", F.lit(pattern), 0), describe_all)


def _context_patterns() -> Column:
    """A mention's patterns. One that needs a word which the context lacks is null."""

    def word(side: str, number: int) -> Column:
        words = F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(number))

    def pattern(doubt: float, *parts: Column) -> Column:
        text = F.when(F.isnotnull(F.concat(*parts)), F.concat_ws(" ", *parts))
        return F.struct(text.alias("pattern"), F.lit(doubt).alias("doubt"))

    value = F.col("value")
    family = (
        F.when(value.rlike(f"@|{OBFUSCATED_AT}"), "<address>")
        .when(value.rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    shape = F.concat(F.lit("<"), shape, F.lit(">"))
    assigned = F.when(F.col("before").rlike(r"""\p{L}["']? *[:=] *["']?\z"""), "=")
    return F.array(
        pattern(LOOSE_UNCERTAINTY, word("before", -1), assigned, family),
        pattern(LOOSE_UNCERTAINTY, word("before", -2), word("before", -1), family),
        pattern(LOOSE_UNCERTAINTY, word("before", -1), family, word("after", 1)),
        pattern(STRICT_UNCERTAINTY, word("before", -1), shape),
        pattern(STRICT_UNCERTAINTY, shape, word("after", 1)),
    )
