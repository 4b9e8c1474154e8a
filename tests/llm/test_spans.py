"""Tests for PII and secret detection. All names, numbers and credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmloom.errors import FilmloomError
from filmloom.llm.pii import PiiDetector, find_personal_data, train_detector
from filmloom.llm.pii_examples import generate_labelled_examples
from filmloom.llm.secret_scan import CHARACTER_CLASSES, scan_secrets
from filmloom.llm.tables import load_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import index_by_key, get_physical_plan, records


def extract_digits(match):
    return [int(digit) for digit in match[0] if digit.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_FRAGMENTS = [
    " ",
    *"a@b.c _d @ . - +1 ( 25 6 0 1.2. 4111111111111111 😀 55512".split(),
]
SECRET_FRAGMENTS = [
    "token",
    "SeCreT",
    "api_key",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCDEFG12",
    "deadbeef01",
    "😀",
    "toKen=",
]


def reference_spans(text, patterns):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (regex, is_valid) in patterns.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span["start"])


def collect_redacted_texts(df):
    return [row["redacted"] for _, row in sorted(index_by_key(df, "doc_id").items())]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_labelled_examples(spark))


@pytest.fixture(params=["personal data", "secrets"])
def scanner(request, detector):
    if request.param == "secrets":
        return scan_secrets, SECRET_PATTERNS, SECRET_FRAGMENTS
    return (
        lambda docs_df: find_personal_data(docs_df, detector),
        PII_PATTERNS,
        PII_FRAGMENTS,
    )


def test_base_spans_match_reference_and_are_always_retained(spark, scanner):
    scan, patterns, fragments = scanner
    rng = random.Random(1)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
            ]
        )
    ) | {None: "a@b.c"}
    result_df = scan(
        add_conflicting_columns(documents(spark, [*texts.items(), (9, texts[9])]))
    )
    rows = records(result_df)
    assert len(rows) == len(texts) + 1
    assert {span["kind"] for row in rows for span in row["base_spans"]} == set(patterns)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (
            row["base_spans"]
            == reference_spans(text, patterns)
            == [s for s in row["spans"] if s["kind"] in patterns]
        )
        redacted_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        remaining_text = "".join(
            character for i, character in enumerate(text) if i not in redacted_positions
        )
        assert re.sub(r"\[\w+\]", "", row["redacted"]) == remaining_text
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_handles_long_runs_and_many_spans(spark, scanner):
    long_runs = [fragment * 100_000 for fragment in ("z", "1", "1 ", "a.", "+1")] + [
        "a@" + "b." * 100_000 + "c"
    ]
    many_spans_text = "é a@b.cd token=gggggggggggg " * 20_000
    results_by_doc = index_by_key(
        scanner[0](documents(spark, enumerate([many_spans_text, *long_runs]))), "doc_id"
    )
    assert results_by_doc[0]["base_spans"] == reference_spans(
        many_spans_text, scanner[1]
    )


def test_empty_input_returns_no_rows(spark, scanner):
    assert records(scanner[0](documents(spark, []))) == []


def test_documents_without_base_spans_are_not_redacted(spark, data_dir, scanner):
    result_df = scanner[0](load_corpus_table(spark, data_dir, "documents"))
    assert result_df.where("size(base_spans) = 0 AND size(spans) > 0").isEmpty()


def test_detects_pii_by_format_and_context(spark, detector):
    cases = {
        "Our office: (312) 555-0147, mornings only.": "Our office: [LOCAL_PHONE], mornings only.",
        "My phone is 555-0147.": "My phone is [LOCAL_PHONE].",
        "Write: jane.roe [at] example [dot] org!": "Write: [SPELLED_EMAIL]!",
        "They were born on 03/14/1987 in Ulm.": "They were born on [BIRTH_DATE] in Ulm.",
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [IBAN] now",
        "SSN: 987-65-4320": "SSN: [NATIONAL_ID]",
        "from 2001:db8::8a2e:370:7334 again": "from [IPV6] again",
        "the card 4111.1111.1111.1112 expired": "the card [CARD_NUMBER] expired",
    }
    non_pii_texts = [
        "Your order 555-0147 is late.",
        "It was released on 03/14/1987.",
        "At 12:30:45, 2 500 000 people came.",
    ]
    result_df = find_personal_data(
        documents(spark, enumerate([*cases, *non_pii_texts])), detector
    )
    assert collect_redacted_texts(result_df) == [*cases.values(), *non_pii_texts]


def test_detector_recall_and_precision_on_holdout_examples(spark, detector):
    holdout_rows = records(generate_labelled_examples(spark, 9_000))[8_000:]
    result_df = find_personal_data(
        documents(spark, enumerate(row["text"] for row in holdout_rows)), detector
    )
    predicted = {
        (row["doc_id"], span["start"], span["end"])
        for row in records(result_df)
        for span in row["spans"]
    }
    expected = {
        (i, span["start"], span["end"])
        for i, row in enumerate(holdout_rows)
        for span in row["spans"]
    }
    assert len(predicted & expected) >= 0.97 * len(expected) and len(
        predicted & expected
    ) >= 0.95 * len(predicted)


def test_pii_kind_without_threshold_is_not_redacted(spark):
    result_df = find_personal_data(
        documents(spark, [(1, "call 555-0147 or a@b.cd")]), PiiDetector("9D", {})
    )
    assert collect_redacted_texts(result_df) == ["call 555-0147 or [EMAIL]"]


def test_training_without_candidates_raises(spark):
    with pytest.raises(FilmloomError, match="no candidates"):
        train_detector(generate_labelled_examples(spark, 0))


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng, width = random.Random(2), characters.window
    alphabets = [characters.alphabet[: rng.randint(1, 70)] for _ in range(60)]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(width, 90)))
        for alphabet in alphabets
    ]
    peaks_df = documents(spark, enumerate(texts)).select(
        "text", characters.peak_entropy(F.col("text"))
    )
    for text, peak in peaks_df.collect():
        window_counts = [
            Counter(text[start : start + width]).values()
            for start in range(len(text) - width + 1)
        ]
        entropies = [
            -sum(count / width * math.log2(count / width) for count in counts)
            for counts in window_counts
        ]
        assert peak == pytest.approx(max(entropies), abs=1e-6)


def test_redacts_random_keys_but_not_allowed_strings(spark):
    rng = random.Random(3)
    alphabets = (
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    )
    keys = [
        f"use {''.join(rng.choices(alphabet, k=40))} here"
        for alphabet in alphabets
        for _ in range(100)
    ]
    padded_key = "x" * 200 + "q7Lm2Zp9Rt4Vb8Nk1Ws6Hd3Jf" + "x" * 200
    allowed = [
        "AbstractSingletonProxyFactoryBeanQuickly",
        "src/main/java/org/widgets/HTTPQueryBuilder_v2",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        "sha256-q7Lm2Zp9Rt4Vb8Nk1Ws6Hd3JfYc5Ug0Ea",
        "q7Lm2Zp9Rt4Vb8Nk1Ws6Hd3JfEXAMPLE",
        "31415926535 " + string.ascii_letters,
    ]
    redacted = collect_redacted_texts(
        scan_secrets(documents(spark, enumerate([*allowed, padded_key, *keys])))
    )
    assert redacted[: len(allowed) + 1] == [*allowed, "[ENTROPY_BASE64]"]
    assert sum(
        bool(re.fullmatch(r"use \[ENTROPY_\w+\] here", text)) for text in redacted
    ) >= 0.97 * len(keys)
    assert collect_redacted_texts(
        scan_secrets(documents(spark, [(1, allowed[4])]), allow_list=())
    ) == ["[ENTROPY_BASE64]"]
