import pyarrow as pa

from shelfspark.operators.extract import BODIES, small_batches


def test_tasks_hold_few_bodies_at_a_time():
    batches = [pa.RecordBatch.from_pydict({"id": list(range(start, start + count))}) for start, count in ((0, 10_000), (10_000, 3))]
    parts = list(small_batches(batches))
    assert max(part.num_rows for part in parts) <= BODIES <= 64
    assert [i for part in parts for i in part.column("id").to_pylist()] == list(range(10_003))
