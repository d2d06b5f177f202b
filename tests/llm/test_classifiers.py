import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import jobs
from foldwise.llm.corpus import sample_labelled_documents
from foldwise.llm.quality import Posterior, QualityModel, loss_and_gradient
from foldwise.llm.toxicity import BUCKETS, Bags, ToxicityModel, gradients
from foldwise.runtime import create_small_dataframe
from tests.llm import scorers
from tests.llm.texts import documents, read

JOBS = [
    (jobs.quality_scores, "quality", 4, 2, 0.7),
    (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
]


def slopes(func, values: np.ndarray) -> np.ndarray:
    steps = 1e-5 * np.eye(values.size).reshape(-1, *values.shape)
    return np.reshape(
        [(func(values + step) - func(values - step)) / 2e-5 for step in steps],
        values.shape,
    )


def is_held_out(ids, folds: int, fold: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in ids]


@pytest.fixture(scope="module")
def labelled(data_dir):
    return read(data_dir, "documents").merge(read(data_dir, "labels"))


@pytest.fixture(scope="module")
def quality_model(spark, data_dir):
    return jobs.train_quality_model(spark, data_dir)


@pytest.fixture(scope="module")
def toxicity_model(labelled):
    return ToxicityModel.fit_sample(
        pa.record_batch({"text": labelled.text, "label": labelled.toxic})
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    bounds = np.array([0, 1, 1, 5, 8, 8])
    labellings = np.array(list(product((0, 1), repeat=8)))
    edge_starts = np.array([1, 2, 3, 5, 6])
    weights = np.exp(
        labellings @ emissions
        + transitions[labellings[:, edge_starts], labellings[:, edge_starts + 1]].sum(
            axis=1
        )
    )
    posterior = Posterior.of(emissions, transitions, bounds)
    np.testing.assert_allclose(
        posterior.marginals(), weights @ labellings / weights.sum()
    )
    np.testing.assert_allclose(posterior.log_partition(), np.log(weights.sum()))


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = rng.normal(size=(9, 2)), np.array([0, 4, 5, 9]), rng.integers(-1, 2, 9)
    parameters = rng.random(11)
    expected = slopes(lambda values: loss_and_gradient(values, *data)[0], parameters)
    np.testing.assert_allclose(
        loss_and_gradient(parameters, *data)[1], expected, atol=1e-5
    )


def test_scores_match_reference_implementation(
    spark, quality_model, toxicity_model, labelled
):
    short_texts = (
        labelled[labelled.text.str.count("\n") < 10]
        .groupby(["quality", "toxic"])
        .head(12)
        .text
    )
    texts = [
        *short_texts,
        None,
        "",
        " \n\n",
        "Ünë A\r\n\n?! 12, a a A.",
        f"{short_texts.iloc[0][:40]}\n{'WIN!! ' * 9}",
    ]
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_model.score(), toxicity_model.score()
    )
    expected = [
        (
            doc_id,
            scorers.quality_score(quality_model, text),
            scorers.toxicity_score(toxicity_model, text),
        )
        for doc_id, text in enumerate(texts)
    ]
    np.testing.assert_allclose(sorted(scores_df.collect()), expected, atol=1e-4)


def test_lines_are_labelled_individually_and_weighted_by_length(
    spark, quality_model, labelled
):
    good, bad = (
        [
            max(text.split("\n"), key=len)
            for text in labelled.query(f"quality == {label} and n_chars > 900").text
        ]
        for label in (1, 0)
    )
    docs_df = documents(
        spark,
        [(1, "\n".join([good[0], good[1], "", bad[0], bad[1], good[2], good[3]]))],
    )
    lines = quality_model.label_lines(docs_df).toPandas()
    assert dict(zip(lines.line, lines.good)) == {
        0: True,
        1: True,
        3: False,
        4: False,
        5: True,
        6: True,
    }
    score = docs_df.select(quality_model.score()).first()[0]
    assert score == pytest.approx(
        np.average(lines.probability, weights=lines.characters)
    )


def test_bags_contain_character_ngrams_of_each_word():
    bags = Bags.of(pa.array(["É", "ab AB", None, "wörd"]))
    assert sorted(np.diff(bags.bounds)) == [
        1,
        3,
        4 + 3 + 2 + 1,
    ] and bags.sizes.tolist() == [1, 6, 1, 10]


def test_gradients_match_softmax_loss_over_mean_embeddings():
    rng = np.random.default_rng(2)
    labels = np.array([1, 0, 0])
    bags = Bags.of(pa.array(["some words, some more", "", "other words"])).renumbered(
        np.arange(BUCKETS) % 7 - 1
    )
    parameters = [rng.normal(size=shape) for shape in ((6, 3), (2, 3), 2)]

    def loss(embeddings, weights, biases):
        logits = (
            np.column_stack([bags.average(column) for column in embeddings.T])
            @ weights.T
            + biases
        )
        return np.mean(np.logaddexp(*logits.T) - logits[np.arange(3), labels])

    for i, gradient in enumerate(gradients(bags, labels, *parameters)):
        expected = slopes(
            lambda values, i=i: loss(*parameters[:i], values, *parameters[i + 1 :]),
            parameters[i],
        )
        np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_unseen_misspellings_are_classified_as_toxic(toxicity_model, labelled):
    clean_text = labelled.query(
        "toxic == 0 and quality == 1 and lang == 'en' and n_chars > 300"
    ).text.iloc[0][:300]
    # The misspelt insults are synthetic test data.
    scores = toxicity_model.score_texts(
        pa.array([clean_text, f"{clean_text} idiott stuupid pathetik worthles"])
    )
    assert scores[0] < 0.5 < scores[1]


def test_edge_case_scores_depend_only_on_text(
    spark, quality_model, toxicity_model, labelled
):
    clean_texts = labelled.query("toxic == 0 and quality == 1 and n_chars > 900").text
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, clean_texts.iloc[0]),
        *[(4, clean_texts.iloc[0])] * 2,
    ]
    rows.append((5, "\n".join([*clean_texts] * 3)))
    scores = (
        documents(spark, rows)
        .select(quality_model.score(), toxicity_model.score())
        .collect()
    )
    quality, toxicity = np.array(scores).T
    assert (
        (quality[:3] == 0).all()
        and (quality[3:] > 0.9).all()
        and np.ptp(quality[3:6]) < 1e-12
    )
    assert (
        (toxicity < 0.5).all()
        and np.ptp(toxicity[:3]) == 0
        and np.ptp(toxicity[3:6]) < 1e-12
    )


@pytest.mark.parametrize("family", [QualityModel, ToxicityModel])
def test_model_without_training_data_returns_neutral_score(spark, family):
    empty_df = documents(spark, [])
    model = family.fit(
        empty_df, create_small_dataframe(spark, [(1, 1)], "doc_id bigint, label int")
    )
    assert documents(spark, [(1, "some text")]).select(model.score()).first()[0] == 0.5
    assert empty_df.select(model.score()).collect() == []


def test_sample_respects_limits_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = documents(
        spark,
        [(None, "x"), (0, "x" * 99), (4, "4"), *((i, str(i)) for i in range(1, 10))],
    )
    label_rows = [
        (None, 1),
        (0, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (3, 1),
        (4, 1),
        (50, 1),
        *((i, 1) for i in range(4, 10)),
    ]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id bigint, label int")
    assert sorted(
        row.text
        for row in sample_labelled_documents(docs_df, labels_df, 100, 50).collect()
    ) == list("456789")
    assert (
        sample_labelled_documents(docs_df, labels_df, 3, 500).count()
        == sample_labelled_documents(docs_df, labels_df, 100, 3).count()
        == 3
    )


@pytest.mark.parametrize(("job", "label", "folds", "fold", "threshold"), JOBS)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label, folds, fold, threshold
):
    labels = read(data_dir, "labels")
    docs = read(data_dir, "documents")
    scores = job(spark, data_dir).toPandas().sort_values("doc_id")
    assert (
        scores.doc_id.tolist() == sorted(docs.doc_id)
        and scores.score.between(0, 1).all()
    )
    assert scores.held_out.tolist() == is_held_out(scores.doc_id, folds, fold)
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() > 0.93
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.6

    labels[label] ^= np.array(is_held_out(labels.doc_id, folds, fold), np.int32)
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang=None, source=None).astype({"lang": "string", "source": "string"})[
        ::-1
    ].to_parquet(tmp_path / "documents.parquet")
    rerun_scores = job(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(rerun_scores.score, scores.score, atol=1e-9)


def test_trains_on_full_sample_when_batches_exceed_steps(labelled, monkeypatch):
    def gradients_spy(bags, labels, *parameters):
        seen_labels.extend(labels)
        return gradients(bags, labels, *parameters)

    seen_labels = []
    monkeypatch.setattr("foldwise.llm.toxicity.gradients", gradients_spy)
    ToxicityModel.fit_sample(
        pa.record_batch({"text": labelled.text, "label": labelled.toxic}), steps=1
    )
    assert len(seen_labels) == 3 * len(labelled)
