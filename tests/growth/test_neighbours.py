"""The number of sort tasks in nearest-neighbour search scales with the number of vectors."""

from __future__ import annotations

from citeloom.operators import similarity
from tests.compare import assert_rows
from tests.growth.plans import shuffle_tasks


def test_sort_tasks_scale_with_vector_entries(spark, table, written, many_tasks):
    entries = table(
        "id bigint, feature string, weight double",
        [(n, "ab"[n % 2], 1.0) for n in range(200)],
    )
    default_tasks = many_tasks(400)
    task_counts = written(similarity, shuffle_tasks)
    result = similarity.find_nearest_neighbours(entries, k=1, quality=0.5)
    assert_rows(
        result.selectExpr("id", "other_id % 2", "similarity"),
        [(n, n % 2, 1.0) for n in range(200)],
    )
    assert task_counts[-1] > default_tasks and result.sparkSession is spark
