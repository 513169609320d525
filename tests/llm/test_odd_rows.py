"""Tests for how document operators handle duplicate rows, null IDs and empty tables."""

import numpy as np
import pyarrow as pa
import pytest

from cabledger.llm.additive_model import AdditiveModel
from cabledger.llm.convnet import ConvNet, ConvNetConfig
from cabledger.llm.decontamination import find_leaks
from cabledger.llm.license_scan import scan_licenses
from cabledger.llm.mixing import mix_sources, compute_temperature_weights
from cabledger.llm.personal_data import sanitise
from cabledger.llm.quality_classifier import score_quality
from cabledger.llm.quality_rules import apply_rules
from cabledger.llm.secret_scan import scan_secrets
from cabledger.llm.toxicity import LANGUAGES, ToxicityModel, score_toxicity
from tests.ahead import precompute_results
from tests.llm.corpus import make_documents, generate_text

# The email address and token are fake test values.
TEXT = f"{generate_text(0)} x@example.org token=0123456789abcdef All rights reserved"
UNTRAINED_MODEL = ToxicityModel(
    ConvNet(ConvNetConfig(table_rows=64), 0), np.zeros(len(LANGUAGES))
)


def leaks(docs):
    benchmark = pa.table({"item_id": [7], "text": [TEXT], "doc_id": [0]})
    return find_leaks(docs, docs.sparkSession.createDataFrame(benchmark))


OPERATORS = {
    "licenses": scan_licenses,
    "quality": lambda docs: score_quality(docs, AdditiveModel(0, [])),
    "leaks": leaks,
    "rules": apply_rules,
    "toxicity": lambda docs: score_toxicity(docs, UNTRAINED_MODEL),
    "mixing": lambda docs: mix_sources(docs, compute_temperature_weights(docs)).drop(
        "position"
    ),
    "secrets": scan_secrets,
    "personal data": sanitise,
}
NATIVE_OPERATORS = ("rules", "mixing", "secrets", "personal data")


@pytest.fixture(scope="module")
def results(request, spark):
    def run_operator(name, ids):
        result_df = OPERATORS[name](make_documents(spark, [TEXT] * len(ids), ids))
        return result_df, result_df.collect()

    yield from precompute_results(request, run_operator)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("ids", [(), (1, 1, None)])
def test_returns_one_result_per_input_row(results, plan_of, name, ids):
    result_df, rows = results(name=name, ids=ids)
    assert sorted(str(row.doc_id) for row in rows) == list(map(str, ids))
    assert all(row[1:] == rows[0][1:] for row in rows)
    if name in NATIVE_OPERATORS:
        assert not any(
            keyword in plan_of(result_df) for keyword in ("Python", "Pandas", "Arrow")
        )
