import math

import numpy as np
import pandas as pd
import pytest
from foldwise.models.mlp import MLP, CASES_PER_WORKER, MlpSetting, Training
from foldwise.models.network_search import NetworkSearch
from foldwise.plans import network_classifiers
from foldwise.plans.classification import HAS_FIVE_PER_CLASS, Problems
from foldwise.sources.outputs import Output
from foldwise.sources.tables import ATTRIBUTES
from tests import tables


@pytest.mark.parametrize("batch", [8, 16, 32, 64, 200])
def test_epoch_processes_each_case_once_with_configured_batch_size(batch):
    a1, a2 = ATTRIBUTES.codes().T[:2]
    counts = np.column_stack([a1 != a2, a1 == a2]) * 1001
    training = Training(
        ATTRIBUTES, counts, [MlpSetting(rate=0.05, batch=batch, max_epochs=1)]
    )
    shards = [training.cases_of(worker) for worker in range(training.workers)]
    assert (
        set(np.bincount(np.concatenate(shards))) == {1001}
        and max(map(len, shards)) <= CASES_PER_WORKER + batch
    )
    weights, moments, steps = map(
        sum, zip(*map(training.descend, range(training.workers)))
    )
    assert steps == math.ceil(432_432 / batch)
    (initial_loss,), _ = training.stack.assess()
    training.finish_leg(weights, moments, steps)
    assert training.runs[0].losses[0] < initial_loss


def trained(
    counts: np.ndarray, setting: MlpSetting, workers: int | None = None
) -> list[float]:
    """Train an MLP and return its per-epoch losses. By default, ``workers`` is derived from the number of cases."""
    training = Training(ATTRIBUTES, counts, [setting])
    training.workers = workers or training.workers
    while training.active:
        training.finish_leg(
            *map(sum, zip(*map(training.descend, range(training.workers))))
        )
    return training.runs[0].losses


@pytest.mark.parametrize("copies", [20, 600])
def test_parameter_averaging_converges_comparably_to_single_worker(copies):
    a1, a2, *_, a5, _ = ATTRIBUTES.codes().T
    counts = copies * np.eye(2, dtype=int)[1 * ((a1 == a2) | (a5 == 1))]
    setting = MlpSetting(max_epochs=9000 // copies)
    serial_losses = trained(counts, setting, workers=1)
    parallel_losses = trained(counts, setting)
    serial_epochs, parallel_epochs = (
        np.argmax(np.array(losses) < 0.02) + 1
        for losses in (serial_losses, parallel_losses)
    )
    assert (
        1 < parallel_epochs <= 1.5 * serial_epochs + 5
        and parallel_losses[-1] < serial_losses[-1] + 0.005
    )


def test_worker_shard_size_is_bounded_for_large_datasets():
    training = Training(
        ATTRIBUTES, np.full((ATTRIBUTES.patterns, 2), 10**9), [MlpSetting(batch=8)]
    )
    shard = training.cases_of(training.workers - 1)
    assert len(shard) == CASES_PER_WORKER and len(set(shard)) == 2 * ATTRIBUTES.patterns


def test_distributed_training_reaches_high_accuracy(spark, data_dir):
    problems = Problems(spark, data_dir, "problem = 'p1'")
    setting = MlpSetting(rate=0.05, batch=16, max_epochs=130)
    search = NetworkSearch(
        problems.packed, ATTRIBUTES, MLP, lambda _: [setting], lanes=1, worker_cases=64
    )
    (fit,) = search.fit_all().collect()
    assert fit.train_accuracy > 0.95 and len(fit.details.losses) == fit.iterations


def test_search_records_diverged_trial_and_continues(spark, tiny_dir):
    settings = [
        MlpSetting(solver="sgd", rate=rate, max_epochs=50) for rate in (1e30, 0.1)
    ]
    problems = Problems(spark, tiny_dir, HAS_FIVE_PER_CLASS, validation_share=0.2)
    trials, best_trials = NetworkSearch(
        problems.packed, ATTRIBUTES, MLP, lambda _: settings, lanes=1
    ).tune()
    for trial in trials.where("trial = 1").collect():
        assert (trial.place, trial.validation_accuracy, trial.iterations) == (
            2,
            None,
            None,
        )
        assert "FloatingPointError" in trial.failure
    assert [(row.trial, row.failure) for row in best_trials.collect()] == [
        (2, None)
    ] * 3


def test_mlp_classifier_study_learns_every_problem(spark, data_dir, tmp_path):
    result = (
        network_classifiers.mlp_classifier_study(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("case_id")
    )
    test_df = tables.cases(data_dir).query("subset == 'test'")
    assert result.case_id.tolist() == test_df.case_id.tolist()
    accuracy = (
        (result.predicted == test_df.label.to_numpy()).groupby(result.problem).mean()
    )
    summary = pd.read_parquet(
        Output(spark, tmp_path).current().path("summary")
    ).sort_values("problem")
    assert (accuracy > 0.75).all()
    np.testing.assert_allclose(summary.test_accuracy, accuracy)


def test_factor_sweep_evaluates_first_best_trial_on_test_set(spark, data_dir, tmp_path):
    result = network_classifiers.mlp_factor_sweep(spark, data_dir, tmp_path).toPandas()
    trial_order = [trial[:2] for trial in network_classifiers.FACTOR_SWEEP]
    assert len(result) == 90 and len(list(tmp_path.glob("*/trials/*/*.csv"))) == 3
    for _, trials in result.groupby("problem"):
        trials = trials.set_index(["factor", "level"]).loc[trial_order]
        assert trials.index[trials.chosen].tolist() == [
            trials.validation_accuracy.idxmax()
        ]
        assert (trials.test_accuracy > 0.75).tolist() == trials.chosen.tolist()


def test_grid_search_ranks_all_networks(spark, data_dir):
    for _, trials in (
        network_classifiers.mlp_grid_search(spark, data_dir)
        .toPandas()
        .groupby("problem")
    ):
        trials = trials.sort_values("place")
        assert (
            trials.place.tolist() == list(range(1, 73))
            and trials.validation_accuracy.is_monotonic_decreasing
        )
        assert (trials.test_accuracy > 0.75).tolist() == [True] + [False] * 71
        assert trials.converged.tolist() == (trials.iterations < 3000).tolist()


def test_regularisation_verdict_reflects_final_generalisation_gaps(spark, data_dir):
    result = network_classifiers.mlp_regularisation_study(spark, data_dir).toPandas()
    assert len(result) == 3 * 2 * 40
    for _, last_epoch in (
        result[result.epoch == 400].sort_values("alpha").groupby("problem")
    ):
        reduction = last_epoch.gap.iloc[0] - last_epoch.gap.iloc[1]
        assert set(last_epoch.verdict) == {
            (
                "reduced"
                if reduction > 0.01
                else "increased" if reduction < -0.01 else "similar"
            )
        }
        assert (
            last_epoch[["train_accuracy", "validation_accuracy"]].min(axis=None) >= 0.8
        )


def test_cascade_adds_units_while_training_error_decreases(
    spark, awkward_dir, tmp_path
):
    result = network_classifiers.cascade_network_predict(
        spark, awkward_dir, tmp_path
    ).toPandas()
    growth_df = pd.read_parquet(
        Output(spark, tmp_path).current().path("growth")
    ).sort_values("units")
    assert (
        sorted(result.case_id)
        == tables.cases(awkward_dir).query("problem != 'untrained'").case_id.tolist()
    )
    for problem, train_df in result[result.subset == "train"].groupby("problem"):
        errors = growth_df[growth_df.problem == problem].train_mse.to_numpy()
        np.testing.assert_allclose(
            train_df.train_mse, ((train_df.label - train_df.score) ** 2).mean()
        )
        assert set(train_df.units) == {len(errors) - 1} and errors[-1] < 0.2
        assert (errors[1:-1] <= 0.99 * errors[:-2]).all()
