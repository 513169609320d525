"""Masking personal data. All people, addresses and numbers are made up for the tests."""

import math
import random
import re

from cabledger.llm.personal_data import ENTITY_KINDS, RedactionPolicy, sanitise
from tests.llm.corpus import collect_by_id, make_documents


def is_valid_card_number(digits):
    luhn_digits = [
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    ]
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def entity_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: is_valid_card_number(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a@b.c", "_x", "@", "1.2.", "0255.", "256", "4111 1111 1111 1111"]
    fragments += ["+1 (555) ", "0100", " ", "-", "😀", "٣", "\n"]
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(600)] + [None]
    long_texts = [
        "a" * 200_000 + " x@example.org",
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
    ]
    actual = collect_by_id(sanitise(make_documents(spark, texts + long_texts)))
    for i, text in enumerate(texts):
        assert [
            span for span in actual[i].spans if span.kind in ENTITY_KINDS
        ] == entity_spans(text)
        assert actual[i].spans or actual[i].text == text
    masked = [actual[len(texts) + i].text for i in range(3)]
    assert masked == ["a" * 200_000 + " [EMAIL]", long_texts[1], "[EMAIL]"]


def test_redacts_terms_by_disclosure_score(spark):
    # Three of 100 documents contain the email. "Quill" appears only in those, so its score is 1.
    # "Oakham" and "baker" appear in five: 1 + ln(3 / 5) / ln(101 / 3) = 0.85. "ask" is in most.
    texts = [
        f"ask Quill, baker of Oakham: q@example.org {day}"
        for day in ("mon", "tue", "wed")
    ]
    texts += ["the Oakham baker"] * 2
    texts += ["ask Zed at 10.0.0.1"] * 4 + ["+1 555 010.0.0.12 overlaps"]
    texts += [f"ask of {i}" for i in range(90)]
    docs = make_documents(spark, texts)
    result_df = sanitise(
        docs, RedactionPolicy(broader_terms={"baker": "artisan"}), with_spans=False
    )
    actual = sorted(result_df.collect())
    assert actual[0].text == "ask [REMOVED], artisan of [NAME]: [EMAIL] mon"
    assert [actual[i].text for i in (3, 5, 9)] == [
        texts[3],
        "ask Zed at [IP]",
        "[PHONE] overlaps",
    ]
    assert [row.text for row in actual[10:]] == texts[10:]
    assert result_df.columns == docs.columns and actual[0].spans == "extra"


def test_disclosure_is_independent_of_distance_to_entity(spark):
    filler = "and so on " * 30
    near = [f"Quill q@example.org {filler}{i}" for i in range(2)]
    far = [f"Quill {filler}q@example.org {i}" for i in range(2, 10)]
    texts = near + far + [f"{filler}{i}" for i in range(90)]
    actual = collect_by_id(sanitise(make_documents(spark, texts)))
    assert [actual[i].text for i in range(100)] == [
        text.replace("Quill", "[REMOVED]").replace("q@example.org", "[EMAIL]")
        for text in texts
    ]


def test_redactions_match_brute_force_pair_counts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        people = rng.sample(range(30), rng.randrange(3))
        names = [f"name{person}" for person in people if rng.random() < 0.9]
        names += [f"name{rng.randrange(30)}"] * (rng.random() < 0.4)
        emails = [
            f"{prefix}{person}@example.org"
            for person in people
            for prefix in "ab"[: 1 + person % 2]
        ]
        rows += [(*names, "." * 200, *emails, str(i))] * rng.choice([1, 1, 3])

    def compute_disclosure(term, entity):
        cooccurrences = [row for row in rows if term in row and entity in row]
        if len(set(cooccurrences)) < 2:
            return 0
        term_count, entity_count = (
            sum(word in row for row in rows) for word in (term, entity)
        )
        return 1 + math.log(len(cooccurrences) / term_count) / math.log(
            (len(rows) + 1) / entity_count
        )

    def redact_word(word, row):
        if "@" in word:
            return "[EMAIL]"
        max_score = max(
            (compute_disclosure(word, other) for other in row if "@" in other),
            default=0,
        )
        return (
            "[REMOVED]"
            if max_score >= 0.95
            else "[NUMBER]" if max_score >= 0.8 else word
        )

    expected = [" ".join(redact_word(word, row) for word in row) for row in rows]
    actual = collect_by_id(
        sanitise(make_documents(spark, [" ".join(row) for row in rows]))
    )
    assert [actual[doc_id].text for doc_id in range(len(rows))] == expected
    assert all(word in " ".join(expected) for word in ("[REMOVED]", "[NUMBER]", "name"))


def test_fully_masks_document_with_thousands_of_emails(spark):
    num_people = 4000
    directory = "".join(f"Zoë{i} at user{i}@example.org\n" for i in range(num_people))
    actual = collect_by_id(
        sanitise(make_documents(spark, [directory, directory + "!", *["at home"] * 20]))
    )
    assert actual[0].text == "[REMOVED] at [EMAIL]\n" * num_people
    assert [span.kind for span in actual[1].spans] == ["email"] * num_people + [
        "removed"
    ] * num_people
