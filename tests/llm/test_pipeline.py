"""The email address and insults in the test data are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pledgeline.llm.mixing import fit_sampling_rates
from pledgeline.llm.steps import read
from pledgeline.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tests.llm.test_jaccard_join import brute_force_classes
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_pii import brute_force
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(
    spark, sample_data, tmp_path, monkeypatch
):
    sample = pq.read_table(sample_data / "sf0.01" / "documents.parquet")
    edge_cases = [
        {"doc_id": 5000},
        {"text": "No id, but jo@example.org"},
        {"doc_id": 5001, "text": ""},
        *sample[:2].to_pylist(),
    ]
    docs = pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)])
    pq.write_table(
        docs.append_column("score", docs["lang"]), tmp_path / "documents.parquet"
    )
    (tmp_path / "labels.parquet").symlink_to(sample_data / "sf0.01" / "labels.parquet")
    inputs = []

    def capture_input(stage):
        return lambda session, df, folder: inputs.append(df) or stage(
            session, df, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(df.dtypes == inputs[0].dtypes for df in inputs)
    _, non_toxic, deduped, redacted, mixed = (df.collect() for df in inputs)

    labels = read(spark, str(tmp_path), "labels")
    scored = (
        inputs[0]
        .select("doc_id", fit_toxicity(inputs[0], labels).score(spark, "text"))
        .collect()
    )
    rejected_ids = {doc_id for doc_id, score in scored if score >= TOXICITY_THRESHOLD}
    assert_same_rows(
        [row[:1] for row in non_toxic],
        [row[:1] for row in scored if row.doc_id not in rejected_ids],
    )
    rejected_labels = [
        label.toxic for label in labels.collect() if label.doc_id in rejected_ids
    ]
    assert sum(rejected_labels) >= 0.9 * max(
        len(rejected_labels), labels.filter("toxic = 1").count()
    )

    canonical_ids = {
        canonical_id
        for _, _, canonical_id in brute_force_classes([row[:2] for row in non_toxic])
    }
    assert sorted((row.doc_id for row in deduped), key=str) == sorted(
        canonical_ids, key=str
    ) and len(deduped) < len(non_toxic)

    originals = {row.doc_id: row.text for row in deduped}
    assert len(redacted) == len(deduped) and all(
        row.n_chars == len(row.text) for row in redacted if row.text
    )
    assert all(
        (row.text != originals[row.doc_id])
        == bool(brute_force(0, originals[row.doc_id])[-1])
        for row in redacted
    )
    assert not any(brute_force(0, row.text)[-1] for row in redacted)

    assert set(mixed) < set(redacted) and 0.4 < len(mixed) / len(redacted) < 0.7
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    assert count_gapless_sequences(packed, 2048) < len(mixed)


@pytest.mark.parametrize(
    ("available", "kept"),
    [
        (
            {"en": 450, "de": 180, "fr": 180, "es": 140, "low_quality": 50},
            [450, 180, 180, 140, 50],
        ),
        (
            {"en": 562, "de": 180, "fr": 180, "es": 28, "low_quality": 50},
            [90, 36, 36, 28, 10],
        ),
        ({"unlabelled": 1000}, [1000]),
    ],
)
def test_mixture_size_is_limited_by_scarcest_domain(spark, available, kept):
    rows = [
        ((tokens, [float(other == domain) for other in available]),)
        for domain, tokens in available.items()
    ]
    profiles = spark.createDataFrame(
        rows, "profile struct<tokens: long, posterior: array<double>>"
    ).coalesce(1)
    assert fit_sampling_rates(
        profiles, tuple(available), corpus_pipeline.MIXTURE
    ).expected == pytest.approx(kept, abs=0.5)


def test_empty_corpus_returns_empty_packing_plan(spark, sample_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(sample_data / "sf0.001" / name)[:0], tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
