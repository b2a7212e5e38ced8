"""Iterative and file-writing operators must return the same results after task retries and shuffle recomputation."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.llm.texts import sort_rows
from warpweft.llm import queries

# Spark aborts a stage after four failed attempts.
MAX_SHUFFLE_LOSSES = 3
RECOVERY_SECONDS = 1.0


@contextmanager
def losing_work(spark):
    """Simulate repeated executor loss by killing running tasks and unregistering shuffle outputs."""
    jvm_context = spark._jsc.sc()
    stop_event = threading.Event()
    failure_counts = Counter()

    def inject_failures():
        while not stop_event.wait(0.05):
            running_task_ids = list(
                jvm_context.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
            )
            if n_killed := sum(
                jvm_context.killTaskAttempt(task_id, False, "lost")
                for task_id in running_task_ids
            ):
                failure_counts["tasks"] += n_killed
                if failure_counts["shuffles"] < MAX_SHUFFLE_LOSSES:
                    jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                        jvm_context.env().executorId()
                    )
                    failure_counts["shuffles"] += 1
                failure_counts["times"] += 1
                stop_event.wait(RECOVERY_SECONDS * failure_counts["times"] ** 0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield failure_counts
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_digests,
        queries.archived_pages,
        queries.language_model_scores,
        queries.bpe_digests,
        queries.simhash_components,
        queries.embedding_clusters,
        queries.source_mix,
        queries.benchmark_neighbours,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, sample_tables, query):
    expected = sort_rows(query(spark, sample_tables).collect())
    with losing_work(spark) as failure_counts:
        actual = sort_rows(query(spark, sample_tables).collect())
    assert failure_counts["tasks"] > 0
    assert actual == expected
