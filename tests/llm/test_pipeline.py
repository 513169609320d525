"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cabledger.operators.saved import save
from tests.llm.corpus import make_documents, generate_text

BENCHMARK_ITEM = generate_text(5000, 40)


def write_tables(data_dir, labels):
    ids = pa.array(range(len(labels)), pa.int64())
    tables = {
        "labels": {"doc_id": ids, "toxic": pa.array(labels, pa.int32())},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    labels = [int(i % 4 == 0) for i in range(200)]
    texts = [
        f"{generate_text(i, 40)} {'blockhead ' * labels[i]}{generate_text(i + 500)}"
        for i in range(200)
    ]
    texts += [
        f"blockhead {generate_text(1000)}",
        texts[1].upper(),
        f"{texts[2]} and more",
        None,
        "",
        None,
    ]
    texts += [
        f"{generate_text(1001)} {BENCHMARK_ITEM}",
        f"{generate_text(1002, 20_000)} x@example.org",
    ]
    docs = make_documents(
        spark, [*texts, texts[3], generate_text(1003)], [*range(208), 3, None]
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    data_dir = write_tables(tmp_path, labels)
    expected_dtypes = docs.dtypes

    remaining_ids, dropped_by_stage = {*range(208), None}, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir)).rows
        assert docs.dtypes == expected_dtypes
        previous_ids, remaining_ids = remaining_ids, {
            row.doc_id for row in docs.collect()
        }
        dropped_by_stage.append(previous_ids - remaining_ids)
    assert dropped_by_stage == [{*range(0, 201, 4), None}, {201, 202}, {206}, set()]

    mixture = sorted(corpus_pipeline.mix(spark, docs, data_dir).collect())
    assert sorted(row.position for row in mixture) == list(range(len(remaining_ids)))
    assert [row.text for row in mixture[:-1]] == [
        texts[i] for i in sorted(remaining_ids)[:-1]
    ]
    assert mixture[-1].text.endswith(" [EMAIL]") and mixture[-1].n_chars == len(
        mixture[-1].text
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
