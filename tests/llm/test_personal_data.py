"""Test PII detection: format matching against reference regexes, and context bootstrapping.

All addresses, numbers, names and secrets in this module are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_letters, digits

import regex

from hopweave.llm import jobs
from hopweave.llm.personal_data import CANDIDATE, find_personal_data
from hopweave.session import create_small_df
from tests.llm.support import (
    write_corpus_folder,
    documents,
    get_executed_plan,
    random_text,
    read_rows,
)
from tests.support.compare import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def is_valid_candidate(kind, value):
    digit_groups = re.split("[^0-9]+", value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            octet and int(octet) <= 255 for octet in digit_groups
        )
    checks = {
        "email": "@" in value or "[at]" in value,
        "phone": 6 <= len("".join(digit_groups)) <= 15,
    }
    return is_valid(kind, value) if kind == "card" else checks.get(kind, True)


def reference_mentions(text):
    """Yield the kind, match and context of valid matches and of candidates not overlapping them."""
    covered_offsets = {
        offset
        for _, start, end in reference_spans(text)
        for offset in range(start, end)
    }
    for kind, pattern in [*REFERENCE_PATTERNS.items(), (None, CANDIDATE)]:
        matches = list(regex.finditer(pattern, text))
        boundaries = [
            0,
            *(offset for match in matches for offset in match.span()),
            len(text),
        ]
        gaps = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        for match, before, after in zip(matches, gaps, gaps[1:]):
            if (
                is_valid(kind, match[0])
                if kind
                else covered_offsets.isdisjoint(range(*match.span()))
            ):
                yield kind, match, before[-48:], after[:48]


def reference_patterns(value, before, after):
    """Return a mention's context patterns, each prefixed with its penalty per unknown identifier."""
    *_, second_prev_word, prev_word = None, None, *re.findall("[a-z]+", before.lower())
    next_word, *_ = *re.findall("[a-z]+", after.lower()), None
    family = (
        "address"
        if is_valid_candidate("email", value)
        else ("code", bool(re.search("[A-Za-z]", value)))
    )
    shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", value))
    assignment = re.search(r"""[A-Za-z]["']? *[:=] *["']?$""", before) and "="
    family_patterns = [
        (prev_word, assignment, family),
        (second_prev_word, prev_word, family),
        (prev_word, family, next_word),
    ]
    patterns = [
        *((0.25, *pattern) for pattern in family_patterns),
        (0.02, prev_word, shape),
        (0.02, shape, next_word),
    ]
    return filter(all, patterns)


def reference_bootstrap(texts):
    """Return the inferred spans, computed with a pure-Python bootstrapping loop."""
    known = {}
    values_by_pattern = defaultdict(Counter)
    candidates = []
    for doc_id, text in enumerate(texts):
        for kind, match, *context in reference_mentions(text):
            for pattern in reference_patterns(match[0], *context):
                values_by_pattern[pattern][match[0]] += 1
            if kind:
                known[match[0]] = 1, kind
            else:
                candidates.append((doc_id, match))
                is_assigned = context[0].endswith(('api_key = "', '"token": "'))
                if re.fullmatch(
                    r"\w{20,}" if is_assigned else r"ghp_\w{16,}", match[0]
                ):
                    known[match[0]] = 1, "secret"

    mention_counts = Counter(match[0] for _, match in candidates)
    for _ in range(3):
        error_probs = defaultdict(list)
        match_counts = Counter()
        for (unknown_penalty, *_), values in values_by_pattern.items():
            support = Counter({"": 0})
            for confidence, kind in map(known.get, values.keys() & known.keys()):
                support[kind] += confidence
            max_support, kind = max(
                (round(total, 9), kind) for kind, total in support.items()
            )
            unknown = [
                value
                for value in values
                if value not in known and is_valid_candidate(kind, value)
            ]
            confidence = round(
                max_support / (len(values) - (1 - unknown_penalty) * len(unknown) + 1),
                9,
            )
            for value in unknown if confidence >= 0.7 else ():
                error_probs[value, kind].append(1 - confidence)
                match_counts[value, kind] += values[value]
        for (value, kind), probs in error_probs.items():
            if 5 * match_counts[value, kind] >= mention_counts[value]:
                known[value] = max(known.get(value, ()), (1 - math.prod(probs), kind))
    return {
        (doc_id, known[m[0]][1], *m.span()) for doc_id, m in candidates if m[0] in known
    }


class SyntheticCorpus:
    """Generated texts containing identifiers in known formats, in unseen formats, and decoys."""

    CONTEXTS = {
        "phone": ["call me on {} tonight", "Mobile: {}", "our hotline {} is open"],
        "email": ["write to {} please", "Contact: {}", "replies reach {} soon"],
        "card": ["charged to card {} today", "Visa: {}"],
        "secret": ['api_key = "{}"', '"token": "{}"', "Authorization Bearer {}"],
        None: [
            "order number {} shipped",
            "Fixed in commit {}",
            "Version: {}",
            "born on {} in",
        ],
    }

    def __init__(self, size):
        self.draw = random.Random(7)
        self.texts = []
        self.unseen = set()
        self.secrets = [
            f"ghp_{self.some(ascii_letters, 35)}7" for _ in range(size // 20)
        ]
        for doc_id in range(size):
            text = random_text(doc_id, 12)
            for kind in self.draw.choices(list(self.CONTEXTS), k=3):
                is_unseen = kind and self.draw.random() < 0.25
                value = self.unusual(kind) if is_unseen else self.usual(kind)
                # Add noise by occasionally using the context of a randomly chosen kind.
                context_kind = (
                    kind
                    if self.draw.random() < 0.95
                    else self.draw.choice(list(self.CONTEXTS))
                )
                text += (
                    f". {self.draw.choice(self.CONTEXTS[context_kind]).format(value)}"
                )
                if is_unseen:
                    self.unseen.add(
                        (doc_id, kind, start := text.rindex(value), start + len(value))
                    )
                text += f"; {random_text(self.draw.random(), 12)}"
            self.texts.append(text)

    def some(self, alphabet, count):
        return "".join(self.draw.choices(alphabet, k=count))

    def card(self, separator, passes=True):
        while is_valid("card", number := self.some(digits, 16)) != passes:
            pass
        return separator.join(re.findall("....", number))

    def usual(self, kind):
        decoys = [
            self.card(" ", False),
            self.card(".", False),
            self.some("abcdef" + digits, 40),
        ]
        decoys += [f"19{self.some(digits, 2)}-03-1{self.some(digits, 1)}", "v12.4.1"]
        return {
            "phone": f"+1 555 {self.some(digits, 3)} {self.some(digits, 4)}",
            "email": f"{self.some(ascii_letters, 7)}@example.com",
            "card": self.card(" "),
            "secret": self.draw.choice(self.secrets),
            None: self.draw.choice(decoys),
        }[kind]

    def unusual(self, kind):
        return {
            "phone": f"(0{self.some(digits, 2)}) 555-{self.some(digits, 4)}",
            "email": f"{self.some(ascii_letters, 7)} [at] example.org",
            "card": self.card("."),
            "secret": f"{self.some(ascii_letters, 9)}{self.some(digits, 3)}",
        }[kind]


def inferred_values(findings, texts):
    spans = findings.spans.where("inferred").collect()
    return {(row.kind, texts[row.doc_id][row.start : row.end]) for row in spans}


def test_report_matches_reference_regexes(spark, sample_dir):
    result = jobs.report_personal_data(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    report = {row.doc_id: row for row in result.collect()}
    for doc in read_rows(sample_dir, "documents"):
        spans, row = reference_spans(doc["text"]), report.pop(doc["doc_id"])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert [
            s for s in row.spans.split(",") if s and "likely" not in s
        ] == formatted_spans
        secrets = re.finditer(r'(?i)token = "([0-9a-f]{40})"', doc["text"])
        secrets = ["likely_secret:{}:{}".format(*secret.span(1)) for secret in secrets]
        assert re.findall(
            "likely[^,]*", row.spans
        ) == secrets and row.n_inferred == len(secrets)
        assert row.has_personal_data == bool(formatted_spans or secrets)
    assert not report


def test_inferred_spans_match_reference_with_high_precision_and_recall(spark, tmp_path):
    corpus = SyntheticCorpus(1500)
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(corpus.texts)
    ]
    report = jobs.report_personal_data(
        spark, write_corpus_folder(spark, tmp_path, documents=rows)
    )
    inferred = {
        (row.doc_id, kind, int(start), int(end))
        for row in report.collect()
        for kind, start, end in re.findall(r"likely_(\w+):(\d+):(\d+)", row.spans)
    }
    assert inferred == reference_bootstrap(corpus.texts)

    inferred -= {
        span
        for span in inferred
        if corpus.texts[span[0]][slice(*span[2:])] in corpus.secrets
    }
    for kind in "phone", "email", "card", "secret":
        predicted, expected = (
            {span for span in spans if span[1] == kind}
            for spans in (inferred, corpus.unseen)
        )
        assert (
            len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)) > 100
        )


def test_invalid_candidates_lower_pattern_confidence_and_are_never_inferred(spark):
    corpus = SyntheticCorpus(0)
    dotted_card = corpus.card(".")
    invalid_cards = [corpus.card(".", passes=False) for _ in range(10)]
    for decoys, expected in (invalid_cards[:1], {("card", dotted_card)}), (
        invalid_cards,
        set(),
    ):
        values = [*(corpus.card("") for _ in range(20)), dotted_card, *decoys]
        texts = [f"paid with {value}" for value in values]
        findings = find_personal_data(
            documents(spark, list(enumerate(texts))), iterations=1
        )
        assert inferred_values(findings, texts) == expected


def test_tie_between_kinds_resolves_to_last_in_sort_order(spark):
    texts = [f"see record RX{n}000" for n in range(7)]
    seeds = [("ab"[n % 2], f"RX{n}000") for n in range(6)] + [("a", "RX1000")]
    seeds = create_small_df(spark, seeds, "kind string, value string")
    findings = find_personal_data(
        documents(spark, list(enumerate(texts))), seeds, 1, 0.4
    )
    assert {("b", "RX1000"), ("b", "RX6000")} <= inferred_values(findings, texts)


def test_format_matching_edge_cases(spark):
    texts = [
        None,
        "",
        "😀é a@b.c_d@e.f, x@y and @z.w a@@b.c\n.@-.-",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000000000000001.2.3.255 1.2.3.99999999999999999999",
        "4111 1111 1111 1111 / 4111-1111-1111-1112 / 4111  1111 1111 1111 / 00000000000000",
        "+1 (555) 010-0000. +1 2 3 +10.20.30.40.50 +36227206271667 10.0.0.1@10.0.0.2",
    ]
    long_runs = "a" * 200_000 + " " + "1" * 200_000 + " x@y" + ".z" * 50_000
    rows = [*enumerate(texts), (3, texts[3]), (None, "a@b.c"), (9, long_runs)]
    spans = find_personal_data(documents(spark, rows)).spans.where("NOT inferred")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    ]
    expected.append((9, "email", 400_002, len(long_runs)))
    assert collect_sorted_rows(spans, "doc_id", "kind", "start", "end") == sorted(
        expected
    )


def test_inferred_values_seed_new_patterns_in_later_iterations(spark):
    local_numbers = [f"555 01{n:02d}" for n in range(8)]
    texts = [f"Please call me +1 555 010 00{n:02d}" for n in range(30)]
    texts += [f"Call me {number}" for number in local_numbers]
    texts += [f"Night line: {number}" for number in [*local_numbers, "555 0999"]]
    texts += [f"Invoice total 555 07{n:02d}" for n in range(5)]
    texts += ["Invoice total +1 555 010 0001"] * 20
    docs = documents(spark, list(enumerate(texts)))

    first_iteration_values = {("phone", number) for number in local_numbers}
    assert (
        inferred_values(find_personal_data(docs, iterations=1), texts)
        == first_iteration_values
    )
    findings = find_personal_data(docs)
    assert inferred_values(findings, texts) == first_iteration_values | {
        ("phone", "555 0999")
    }
    patterns = {row.pattern for row in findings.patterns.collect()}
    assert (
        "night line <number>" in patterns and "invoice total <number>" not in patterns
    )


def test_custom_seeds_bootstrap_kind_without_known_format(spark):
    texts = [f"Patient record PX{n}07Q was opened" for n in range(10, 16)]
    seeds = [*(("patient", f"PX{n}07Q") for n in range(10, 15)), (None, "PX1507Q")]
    seeds = create_small_df(spark, seeds, "kind string, value string")
    findings = find_personal_data(
        documents(spark, list(enumerate(texts))), seeds, iterations=1
    )
    assert inferred_values(findings, texts) == {
        ("patient", f"PX{n}07Q") for n in range(10, 16)
    }


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).spans.isEmpty()
