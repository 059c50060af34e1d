"""Tests that the attention classifier learns passage importance from document-level labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from returnscope.llm import attention, quality
from returnscope.llm.queries import quality_scores
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def make_text_with_spam(seed: int) -> str:
    """Generate a synthetic document of eight passages, one of which is spam."""
    passages = [generate_text(f"{seed}-{i}", quality.PASSAGE_WORDS) for i in range(8)]
    passages[seed % 8] = passages[seed % 8].upper().replace(" ", "!! ")
    return "\n".join(passages)


ROWS = [
    (n, make_text_with_spam(n) if n % 3 == 0 else generate_text(n, 512))
    for n in range(300)
]


def make_labels_df(spark, pairs):
    doc_ids, labels = ([pair[i] for pair in pairs] for i in (0, 1))
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "quality": pa.array(labels, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(200)])
    return quality.fit_quality_model(
        documents(spark, ROWS, "label", "quality"), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = attention.Bags(rng.normal(size=(9, 4)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    network = attention.fit(
        bags, labels, attention.Training(3, 2, n_steps=3, learning_rate=0.3)
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(bags)[0])).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        )
        network.weights[name] -= step


def test_single_spam_passage_determines_prediction_and_gets_top_attention(spark, model):
    scored_rows = quality.score_quality(documents(spark, ROWS[200:]), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in scored_rows)
    assert all(
        row.top_passage == row.doc_id % 8 for row in scored_rows if row.doc_id % 3 == 0
    )


def test_edge_case_scores_depend_only_on_row_text(spark, model):
    scored_rows = quality.score_quality(
        documents(spark, make_edge_case_rows(), "score"), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        expected_scores, _ = model.predict(
            quality.encode_passages(pa.array([row.text or ""]))
        )
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            expected_scores[0], abs=1e-9
        )


def test_drop_low_quality_keeps_only_accepted_rows_unchanged(spark, model):
    filtered_df = quality.drop_low_quality(
        documents(spark, ROWS[200:], "score", "row"), model
    )
    expected = [(n, text, None, "extra", "extra") for n, text in ROWS[200:] if n % 3]
    assert sorted(filtered_df.collect()) == expected


@pytest.mark.parametrize(
    "pairs, sample, chance",
    [
        ([], quality.SampleLimits(), 1 / 2),
        (
            [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 0)],
            quality.SampleLimits(),
            2 / 3,
        ),
        ([(n, 1) for n in range(9)], quality.SampleLimits(max_documents=3), 4 / 5),
        ([(n, 1) for n in range(9)], quality.SampleLimits(max_passages=20), 3 / 4),
    ],
)
def test_single_class_predicts_smoothed_mean_of_capped_sample(
    spark, pairs, sample, chance
):
    docs_df = documents(spark, ROWS[:9] * 2)
    fitted_model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, pairs), sample
    )
    assert fitted_model.predict(quality.encode_passages(pa.array(["any"])))[
        0
    ] == pytest.approx([chance])


def test_job_is_accurate_on_holdout_without_label_leakage(spark, small, data):
    scores = quality_scores(spark, small).toPandas().set_index("doc_id").sort_index()
    labels = pq.read_table(f"{small}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(scores.held_out)
    assert (labels.doc_id.map(scores.predicted) == labels.quality)[
        is_held_out
    ].mean() >= 0.97

    labels.loc[is_held_out, "quality"] ^= 1
    labels.to_parquet(f"{data}/labels.parquet")
    pq.write_table(
        pq.read_table(f"{small}/documents.parquet"), f"{data}/documents.parquet"
    )
    assert (
        quality_scores(spark, data)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        .equals(scores)
    )


def test_empty_input(spark, model):
    assert quality.score_quality(documents(spark, []), model).collect() == []
