"""All addresses, numbers and names in these tests are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from pledgeline.llm.pii import (
    RedactionPolicy,
    find_personal_data,
    personal_data_spans,
    sanitise,
)
from tests.llm.support import make_documents
from tests.support import assert_same_rows, explain_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(entity_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if entity_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[entity_type]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), priority, entity_type, match.end())
        for priority, (entity_type, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(entity_type, match[0])
    )
    serialised = ",".join(
        f"{entity_type}:{start}:{end}" for start, _, entity_type, end in spans
    )
    counts = (
        sum(span[2] == entity_type for span in spans)
        for entity_type in REFERENCE_PATTERNS
    )
    return doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised


def test_entities_match_reference_regexes(spark, tmp_path):
    rng = Random(5)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "1",
        "0000255",
        "10.0.0.1",
        "1.2.3.256",
        "é",
        "\U0001f600",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "+33 (1) 23.45.67.89",
        "\n",
        "x",
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(12)))
                    for _ in range(1500)
                ),
            ]
        )
    )
    rows += [rows[5], (None, "a@b.c")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow", explain_plan(spans_df))
    entities = [
        (*row[:-1], ",".join(re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans)))
        for row in spans_df.collect()
    ]
    assert_same_rows(entities, [brute_force(*row) for row in rows])


def test_handles_long_character_runs_and_many_entities_without_truncation(spark):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    expected = [*texts[:2], "[EMAIL]", texts[3], "[REMOVED] [IP] " * 20_000]
    assert_same_rows(
        sanitise(make_documents(spark, enumerate(texts))).select("doc_id", "text"),
        enumerate(expected),
    )


@pytest.fixture
def corpus(spark):
    """Build 64 documents. The email address appears in two, so its information content is five bits."""
    texts = [
        "\ufeffQuillfeather of Marlowe Street, Oxbury: jo@example.org",
        "Write to JO@example.org (\U0001f600 quillfeather, Marlowe, Oxbury, unique)",
        "Card 4111 1111 1111 1111 or +4111 1111 1117, typo. Zebulon, Zebulon",
        *(f"Oxbury {'news ' * n}" for n in range(4)),
        *(f"The market is to the left of the street {'again ' * n}" for n in range(55)),
        None,
        "",
    ]
    return make_documents(spark, enumerate(texts))


@pytest.mark.usefixtures("nothing_is_small")
def test_quasi_identifiers_are_generalised_when_safe_and_redacted_otherwise(corpus):
    cleaned = sanitise(corpus)
    assert cleaned.dtypes == corpus.dtypes
    expected = [
        "\ufeff[REMOVED] of mar* Street, Oxbury: [EMAIL]",
        "Write to [EMAIL] (\U0001f600 [REMOVED], mar*, Oxbury, unique)",
        "Card [CARD] or [PHONE], typo. [REMOVED], [REMOVED]",
    ]
    unchanged = corpus.filter("doc_id > 2").select("doc_id", "text").collect()
    assert_same_rows(
        cleaned.select("doc_id", "text"), [*enumerate(expected), *unchanged]
    )


def test_disclosure_threshold_and_generalisation_are_configurable(corpus):
    # The town appears in six documents, so it discloses 5 - log2(3) of the email's five bits, a ratio of 0.683.
    policy = RedactionPolicy(
        max_disclosure=0.68,
        generalise=lambda term: F.when(term.isin("oxbury", "market"), "<place>"),
    )
    spans = find_personal_data(corpus, policy).filter("doc_id = 0").first().spans
    assert list(map(tuple, spans)) == [
        ("removed", 1, 13),
        ("removed", 17, 24),
        ("generalised", 33, 39),
        ("email", 41, 55),
    ]


@pytest.mark.parametrize("copies", [1, 50])
def test_redacts_name_that_appears_in_one_distinct_text(spark, copies):
    unchanged = [f"Write to the market, stall {n}" for n in range(1000)]
    cleaned = sanitise(
        make_documents(
            spark,
            enumerate(
                [*unchanged, *["Write to Quillfeather: jo@example.org"] * copies]
            ),
        )
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        enumerate([*unchanged, *["Write to [REMOVED]: [EMAIL]"] * copies]),
    )


def test_empty_table_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
