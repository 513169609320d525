"""Tests for license detection on synthetic documents."""

import numpy as np
import pytest

from cabledger.llm.license_scan import LicenseIndex, align, scan_licenses, winnow
from cabledger.llm.license_templates import TEMPLATES
from tests.llm.corpus import collect_by_id, make_documents, generate_text

INDEX = LicenseIndex(TEMPLATES, min_coverage=0.7)


def get_license_text(name, variant=0):
    return TEMPLATES[name][variant].replace("{", "").replace("}", "")


def detect_licenses(text):
    return [match.license for match in INDEX.scan([text])[0]]


def test_winnow_selects_minimum_hash_in_each_window():
    hashes = np.random.default_rng(0).integers(0, 20, 200)
    selected = set(winnow(hashes, 4))
    for start in range(197):
        assert (
            min(hashes[start : start + 4])
            in hashes[list(selected & {*range(start, start + 4)})]
        )
    assert len(selected) < 100


def test_alignment_tolerates_edits_within_band():
    assert align("abcdef", "xxabXYcdfxx", 0, 6) == {0: 2, 1: 3, 2: 6, 3: 7, 5: 8}
    assert align("abc", "xxxxxxabc", -1, 1) == {}


@pytest.mark.parametrize("name", TEMPLATES)
def test_distinguishes_similar_license_templates(name):
    for variant in range(len(TEMPLATES[name])):
        prefix = generate_text(variant)
        license_text = get_license_text(name, variant).upper()
        text = f"{prefix} {license_text}\n{generate_text(9)}"
        ((match,),) = INDEX.scan([text])
        assert (match.license, match.coverage) == (name, 1)
        assert text[match.start : match.end] == license_text.rstrip("./")


def test_coverage_is_fraction_of_template_words_matched():
    words = get_license_text("MIT").split()
    edited = [*words[:20], "some", "more", "words", *words[20:30], *words[35:]]
    ((match,),) = INDEX.scan([" * ".join(edited)])
    ((full,),) = INDEX.scan([get_license_text("MIT")])
    assert (match.words, match.coverage) == (
        full.words - 5,
        (full.words - 5) / full.words,
    )


@pytest.mark.parametrize(
    ("name", "last_words"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_span_and_coverage_use_full_license_text(name, last_words):
    opening, _, rest = " ".join(get_license_text(name).split()).partition("¶")
    (full,), (partial,) = INDEX.scan([opening + rest, opening])
    assert (opening + rest)[: full.end].endswith(last_words)
    assert (full.license, full.start, full.coverage) == (name, 0, 1)
    assert (
        partial.license == name and partial.coverage == partial.words / full.words < 0.6
    )


def test_ignores_unknown_licenses_and_fragments():
    assert (
        detect_licenses("Licensed under the Acme License. All rights are reserved.")
        == []
    )
    assert detect_licenses(" ".join(get_license_text("MIT").split()[:25])) == []
    assert INDEX.scan(["Released under the", "MIT License"]) == [[], []]


def test_reports_all_consecutive_occurrences():
    notice = "Released under the MIT License. "
    assert (
        detect_licenses(notice * 300 + get_license_text("ISC") * 2)
        == ["MIT"] * 300 + ["ISC"] * 2
    )


def test_detects_notice_at_end_of_long_text(spark):
    long_text = "😀 " + generate_text(1, 60_000)
    actual = collect_by_id(
        scan_licenses(
            make_documents(spark, [None, "", f"{long_text} Licensed under CC BY 4.0"])
        )
    )
    assert actual[0].matches == actual[1].matches == []
    assert actual[2].matches == [
        (len(long_text) + 1, len(long_text) + 25, "CC-BY-4.0", 6, 1.0)
    ]
