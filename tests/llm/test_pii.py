"""Test that base PII spans match their rules exactly and the tree model detects what they miss.

All names, addresses and numbers in this file are synthetic.
"""

from __future__ import annotations

import random
import re

import pytest

from feedmart.llm.pii import PiiModel
from feedmart.llm.pii_candidates import BASE_KINDS
from feedmart.llm.pii_examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def redact_texts(spark, model: PiiModel, texts) -> list[str | None]:
    return [text for _, text in collect_rows(model.redact(documents(spark, texts)))]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "é😀",
        "\n",
    ]
    fragments += [
        "255",
        "256",
        "1.2.3.4",
        "0" * 25,
        "4111111111111111",
        "4111 1111 1111 1111",
    ]
    fragments += ["+49 30 1234567", "99999999999", "x", "_", "0"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)),
    ]
    actual = collect_rows(
        model.find(with_conflicting_columns(documents(spark, texts), "spans"))
    )
    for (_, spans), text in zip(actual, texts, strict=True):
        assert sorted(
            span[:3] for span in spans if span.kind in BASE_KINDS
        ) == reference_pii_spans(text)


def test_error_rates_are_low_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=99)
    true_positives = false_positives = false_negatives = 0
    for true_spans, predicted_spans in examples_df.select(
        "spans", model.spans(examples_df.text)
    ).collect():
        model_spans = [span for span in predicted_spans if span.kind not in BASE_KINDS]
        true_positives += bool(true_spans and model_spans)
        false_positives += bool(model_spans and not true_spans)
        false_negatives += bool(true_spans and not predicted_spans)
    assert (
        true_positives > 500
        and false_positives < 0.03 * true_positives
        and false_negatives < 0.03 * true_positives
    )


def test_context_disambiguates_identical_formats(spark, model):
    expected = {
        "Please call 4155550134 today": "Please call [OTHER_PHONE] today",
        "Your order 4155550134 has shipped": "Your order 4155550134 has shipped",
        "My SSN is 219099999.": "My SSN is [NATIONAL_ID].",
        "It weighs 219099999 bytes": "It weighs 219099999 bytes",
        "jo [at] example [dot] org wrote": "[SPELLED_EMAIL] wrote",
        "Version 2.0, at 12:30:45 on 2024-01-05": "Version 2.0, at 12:30:45 on 2024-01-05",
        "so +1 (605) 555-0105 4111111111111111 on": "so [OTHER_PHONE] [OTHER_CARD] on",
    }
    assert redact_texts(spark, model, expected) == list(expected.values())


def test_redaction_merges_overlapping_spans(spark, model):
    texts = ["😀 jo@10.0.0.1, 10.0.0.2", "+1 (605) 555-0105", "a@b.c+d@e.f"]
    assert redact_texts(spark, model, texts) == [
        "😀 [EMAIL], [IP]",
        "[PHONE]",
        "[EMAIL][EMAIL]",
    ]


def test_handles_long_and_adversarial_texts_without_truncation(spark, model):
    long_text = prose(1, 200_000)
    non_pii_texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 100_000,
    ]
    texts = [
        f"{long_text} jo@example.org",
        "é jo@example.org " * 20_000,
        "a@" + "b." * 50_000 + "c",
    ]
    assert redact_texts(spark, model, texts + non_pii_texts) == [
        f"{long_text} [EMAIL]",
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
        *non_pii_texts,
    ]


def test_preserves_rows_and_columns_without_pii(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "spans", "x_1", "kind"
    )
    result_df = model.redact(docs_df)
    assert result_df.columns == docs_df.columns and collect_rows(
        result_df
    ) == collect_rows(docs_df)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert model.find(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None), ("call 415-555-0134", None)]])
def test_detects_base_spans_without_training_examples(spark, rows):
    model = PiiModel.fit(make_df(spark, rows, ANNOTATED_SCHEMA))
    assert redact_texts(spark, model, ["call 415-555-0134, a@b.c"]) == [
        "call 415-555-0134, [EMAIL]"
    ]
