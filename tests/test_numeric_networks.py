import numpy as np
import pandas as pd
import pytest

from foldwise.models.cascade import CascadeSetting
from foldwise.models.mlp import MlpSetting
from foldwise.models.numeric_cascade import grow_cascade
from foldwise.models.numeric_mlp import NumericNetworks
from foldwise.models.shards import DataSplit, TrainingRows
from foldwise.plans.numeric_networks import numeric_cascade_predict, numeric_mlp_study
from foldwise.roles import ColumnRoles
from foldwise.runtime import SEED
from foldwise.sources.outputs import Output
from tests import brute_force, tables
from tests.tables import X

ROLES = ColumnRoles("id", ("a", "b", "c"), ("label",))


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def make_ring_dataset(num_rows: int) -> pd.DataFrame:
    """Build a dataset that is not linearly separable, with differently scaled features, one of them constant."""
    a, b = np.random.default_rng(0).normal(size=(2, num_rows))
    return pd.DataFrame(
        {
            "id": range(num_rows),
            "a": 100 * a + 7,
            "b": b,
            "c": 3.0,
            "label": 1.0 * (a * a + b > 0.5),
        }
    )


def fit_reference_cascade(
    x: np.ndarray, y: np.ndarray, setting: CascadeSetting
) -> tuple[np.ndarray, list[float]]:
    """Return hidden activations, scores and MSEs of a cascade fitted by finite differences without early stopping."""

    def adam(loss, weights):
        first_moment = second_moment = 0
        for step in range(1, setting.max_epochs + 1):
            gradient = (
                np.array(
                    [
                        loss(weights + h) - loss(weights - h)
                        for h in 1e-6 * np.eye(len(weights))
                    ]
                )
                / 2e-6
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            weights = weights - setting.rate * first_moment / (1 - 0.9**step) / (
                np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            )
        return weights

    rng, features = np.random.default_rng(SEED), np.column_stack(
        [np.ones(len(x)), brute_force.fit_standardiser(x)(x)]
    )
    output_weights = rng.normal(0, 0.1, features.shape[1])
    errors = []
    while True:
        output_weights = adam(
            lambda weights: np.mean((sigmoid(features @ weights) - y) ** 2),
            output_weights,
        )
        residuals = y - sigmoid(features @ output_weights)
        errors.append(np.mean(residuals**2))
        if len(errors) > setting.max_units:
            return (
                np.column_stack([features[:, 1 + x.shape[1] :], y - residuals]),
                errors,
            )
        initial_weights = rng.normal(0, 0.1, len(output_weights))
        unit_weights = adam(
            lambda weights: -abs(
                np.corrcoef(sigmoid(features @ weights), residuals)[0, 1]
            ),
            initial_weights,
        )
        features, output_weights = np.column_stack(
            [features, sigmoid(features @ unit_weights)]
        ), np.append(output_weights, 0)


def test_cascade_matches_serial_reference(spark):
    samples = make_ring_dataset(500)
    setting = CascadeSetting(
        max_units=2, max_epochs=6, rate=0.02, min_gain=-1, min_share=0
    )
    network = grow_cascade(TrainingRows(spark.createDataFrame(samples), ROLES), setting)
    x = samples[list(ROLES.inputs)].to_numpy()
    expected_outputs, expected_errors = fit_reference_cascade(
        x, samples.label.to_numpy(), setting
    )
    np.testing.assert_allclose(network.errors, expected_errors, rtol=1e-4)
    np.testing.assert_allclose(network(x), expected_outputs, atol=1e-3)


@pytest.mark.parametrize(
    ("errors", "ends"),
    [
        ([0.2], False),
        ([0.009], True),
        ([0.2, 0.19], False),
        ([0.2, 0.199], True),
        (0.9 ** np.arange(11), True),
    ],
)
def test_cascade_growth_stops_on_low_error_plateau_or_max_units(errors, ends):
    assert CascadeSetting().ends_growth(errors) == ends


def test_cascade_job_learns_and_each_unit_is_a_sigmoid_of_its_inputs(
    spark, data_dir, tmp_path
):
    result = numeric_cascade_predict(
        spark, data_dir, tmp_path, setting=CascadeSetting(max_units=1)
    ).toPandas()
    scored = tables.samples(data_dir).merge(
        result, on="sample_id", validate="1:1", how="outer"
    )
    assert (scored.label == (scored.y1 > 0)).all() and (
        scored.test == (scored.split == "test")
    ).all()
    activations = np.column_stack(
        [np.ones(len(scored)), scored[X], np.stack(scored.hidden), scored.score]
    )
    unsaturated = ((activations[:, 13:] > 1e-6) & (activations[:, 13:] < 1 - 1e-6)).all(
        axis=1
    )
    for i in (13, 14):
        weights = np.linalg.lstsq(
            activations[unsaturated, :i], -np.log(1 / activations[unsaturated, i] - 1)
        )[0]
        np.testing.assert_allclose(
            sigmoid(activations[:, :i] @ weights), activations[:, i], atol=1e-7
        )
    mse_history = (
        pd.read_parquet(Output(spark, tmp_path).current().path("growth"))
        .sort_values("units")
        .train_mse
    )
    train_mse = brute_force.mse(scored.score[~scored.test], scored.label[~scored.test])
    np.testing.assert_allclose([*set(scored.train_mse), mse_history.iloc[1]], train_mse)
    assert (
        train_mse < mse_history.iloc[0] < 0.1
        and (scored.predicted == scored.label)[scored.test].mean() > 0.9
    )


def test_mlp_converges_similarly_across_worker_counts_and_reports_correct_loss(spark):
    samples = make_ring_dataset(12_000)
    setting = MlpSetting((8,), "tanh", alpha=0.01, batch=50, max_epochs=24)
    training = TrainingRows(spark.createDataFrame(samples), ROLES, "id % 4 = 0")
    few_workers, many_workers = (
        NumericNetworks(training, size).fit(DataSplit((0,), (1,)), [setting])[0]
        for size in (6000, 750)
    )
    assert (
        len(few_workers.losses) == len(many_workers.losses) == 24
        and many_workers.losses[-1] < 1.5 * few_workers.losses[-1] < 0.25
    )
    scores = many_workers.network(samples[list(ROLES.inputs)].to_numpy())[:, 0]
    train_mask = samples.id % 4 > 0
    log_loss = -np.log(np.where(samples.label, scores, 1 - scores))[train_mask].mean()
    weights = np.delete(many_workers.network.parameters, [*range(24, 32), 40])
    assert many_workers.losses[-1] == pytest.approx(
        log_loss + 0.01 / 50 / 2 * weights @ weights, rel=1e-5
    )
    assert (
        many_workers.held_out_accuracy
        == ((scores > 0.5) == samples.label)[~train_mask].mean()
    )


def test_mlp_rejects_solvers_other_than_adam(spark):
    learner = NumericNetworks(
        TrainingRows(spark.createDataFrame(make_ring_dataset(5)), ROLES)
    )
    with pytest.raises(ValueError, match="trained by Adam"):
        learner.fit(DataSplit((0,)), [MlpSetting(solver="lbfgs")])


def test_mlp_study_refits_first_best_setting_and_writes_reports(
    spark, data_dir, tmp_path
):
    result = numeric_mlp_study(spark, data_dir, tmp_path).toPandas()
    scored = tables.samples(data_dir).merge(
        result, on="sample_id", validate="1:1", how="outer"
    )
    version = Output(spark, tmp_path).current()
    trials, losses, summary, roc = (
        pd.read_parquet(version.path(name))
        for name in ("trials", "losses", "summary", "roc_summary")
    )
    accuracies = trials.set_index("setting").validation_accuracy.sort_index()
    assert (
        len(trials) == 10
        and set(scored.setting) == {accuracies.idxmax()}
        and set(scored.epochs) == {len(losses)}
    )
    assert (
        set(scored.validation_accuracy) == {accuracies.max()}
        and scored.groupby(X).score.nunique().max() == 1
    )
    accuracy = (scored.predicted == scored.label)[scored.split == "test"].mean()
    assert (
        accuracy == pytest.approx(summary.test_accuracy[0])
        and accuracy >= 0.92
        and roc.auc[0] > 0.97
    )
    assert all(
        map(version.has, ("set_aside", "confusion_matrix", "class_report", "roc_curve"))
    )
