"""Check counts against a Python reference, and each quality rule on a text that violates it."""

import random
import re
from collections import Counter

from cabledger.llm.quality_rules import Rule, apply_rules
from tests.llm.corpus import collect_by_id, make_documents, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\n",
        "a\n",
        "\n",
        "#\r\n",
        "😀\x0b",
        "\xa0",
        "\x1c",
        "\0",
    ]
    texts = [
        "".join(rng.choices(fragments[: i % 11 + 1], k=i % 70)) for i in range(400)
    ]
    texts += [
        None,
        "a b c d e a b c d e",
        generate_text(0, 40_000) * 2,
        "x" * 300_000,
        "a " * 4099,
    ]
    actual = collect_by_id(
        apply_rules(make_documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    )
    assert [actual[i][1:] for i in range(len(texts))] == [
        compute_expected_counts(text or "") for text in texts
    ]


def test_rejected_documents_report_violated_rule(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    cases = {
        "too_short": generate_text(0, 9),
        "repeated_passages": f"{generate_text(0, 39)} {generate_text(0, 5)}",
        "word_length": " ".join(
            f"the {word * 12}" for word in generate_text(0).split()
        ),
        "symbols": " | ".join(generate_text(0).split()),
        "capitals": generate_text(0, 40).upper(),
        "stop_words": " ".join(f"item{i}" for i in range(50)),
        "repeated_lines": "\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    boundary_cases = [
        generate_text(0, 10),
        f"{generate_text(0, 45)} {generate_text(0, 5)}",
        generate_text(1, 500, "de"),
    ]
    actual = sorted(
        apply_rules(make_documents(spark, [*cases.values(), *boundary_cases])).collect()
    )
    assert [row.broken_rules for row in actual] == [[name] for name in cases] + [[]] * 3
    assert [row.kept for row in actual] == [False] * len(cases) + [True] * 3


def test_custom_rules_run_in_single_pass_without_shuffle(
    spark, sample_archive, plan_of
):
    docs = spark.read.parquet(f"{sample_archive}/documents.parquet")
    plan = plan_of(apply_rules(docs, [Rule("long", "n_words", high=5)]))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("[#*$%&|<>]") == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
