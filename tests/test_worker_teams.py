import pickle

import numpy as np

from foldwise.models import network_search
from foldwise.models.mlp import MlpSetting, Training, _Stack
from foldwise.runtime import create_small_dataframe
from foldwise.sources.tables import ATTRIBUTES


def measure_gradient_call_ratio(monkeypatch, settings: list[MlpSetting]) -> float:
    """Return the ratio of gradient calls for batched versus individual workers, asserting that their results are identical."""
    first_attribute, second_attribute = ATTRIBUTES.codes().T[:2]
    training = Training(
        ATTRIBUTES,
        37
        * np.column_stack(
            [first_attribute != second_attribute, first_attribute == second_attribute]
        ),
        settings,
        1000,
    )
    original_differentiate = _Stack.differentiate
    calls = []
    monkeypatch.setattr(
        _Stack,
        "differentiate",
        lambda *args: calls.append(1) or original_differentiate(*args),
    )
    batched_results = list(training.descend_together(range(training.workers)))
    batched_call_count = len(calls)
    np.testing.assert_equal(
        batched_results, list(map(training.descend, range(training.workers)))
    )
    return batched_call_count / (len(calls) - batched_call_count)


def test_unequal_size_workers_share_gradient_calls_and_match_individual_results(
    monkeypatch,
):
    assert measure_gradient_call_ratio(monkeypatch, [MlpSetting((5, 3), "tanh")]) < 0.25


def test_workers_share_gradient_calls_with_small_batches_and_momentum(monkeypatch):
    assert (
        measure_gradient_call_ratio(
            monkeypatch,
            [
                MlpSetting(solver="sgd", batch=8, momentum=momentum)
                for momentum in (0.5, 0.9)
            ],
        )
        < 0.25
    )


def test_workers_share_gradient_calls_with_stacked_settings_and_early_stopping(
    monkeypatch,
):
    settings = [
        MlpSetting((4,), alpha=value, rate=value, early_stopping=True)
        for value in (0.001, 0.01)
    ]
    assert measure_gradient_call_ratio(monkeypatch, settings) < 0.25


def test_large_stack_packs_workers_of_two_sizes_into_full_batches(monkeypatch):
    settings = [MlpSetting(alpha=0.0001 * i) for i in range(1, 7)]
    training = Training(
        ATTRIBUTES, np.full((ATTRIBUTES.patterns, 2), 25), settings, 900
    )
    original_descend = Training._descend_in_step
    workers_per_batch = []
    monkeypatch.setattr(
        Training,
        "_descend_in_step",
        lambda *args: workers_per_batch.append(len(args[1])) or original_descend(*args),
    )
    assert len(list(training.descend_together(range(training.workers)))) == 24
    assert workers_per_batch == [3] * 8


def test_small_batch_worker_groups_share_a_replica_without_changing_partial_sums(spark):
    def run_training_round(
        setting: MlpSetting, max_groups_per_replica: int
    ) -> tuple[int, dict]:
        training = Training(
            ATTRIBUTES, np.full((ATTRIBUTES.patterns, 2), 9), [setting], 100
        )
        state_rows = [
            (0, *network_search._serialise_training("problem", None, training))
        ]
        replicas_df = network_search._replicate_states(
            create_small_dataframe(
                spark, state_rows, f"key bigint, {network_search.STATE_SCHEMA}"
            ),
            5,
            max_groups_per_replica,
        )
        partial_sums = network_search._run_worker_groups(
            replicas_df.toArrow().to_batches(), teams=5, added_up=True
        )
        return replicas_df.count(), {
            batch["slot"][0].as_py(): pickle.loads(batch["state"][0].as_py())[1]
            for batch in partial_sums
        }

    (shared_replica_count, shared_sums), (separate_replica_count, separate_sums) = (
        run_training_round(MlpSetting(batch=8), limit) for limit in (9, 1)
    )
    assert (shared_replica_count, separate_replica_count, len(separate_sums)) == (
        1,
        5,
        5,
    )
    np.testing.assert_equal(shared_sums, separate_sums)
    assert run_training_round(MlpSetting((64, 64), batch=64), 9)[0] == 5
