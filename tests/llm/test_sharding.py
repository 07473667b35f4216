import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from tests.helpers import executed_plan, sorted_rows, collect_sorted_rows
from tests.llm.corpus import generate_text
from tillhouse.llm.histogram_sort import KeyHistogram
from tillhouse.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s, n in counts.items() for slot in range(n)
    }


def test_splitters_are_within_tolerance_for_clustered_keys(frame):
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(1000),
        *(10**15 + 7 * step for step in range(1000)),
    ]
    rows = [(key, rng.randrange(1, 5)) for key in keys]
    splitters = KeyHistogram(
        frame("k long, w long", rows), col("k"), col("w")
    ).splitters(7, tolerance=0.01)

    target_weight = sum(weight for _, weight in rows) / 7
    assert len(splitters) == 6
    for i, (upper_bound, cumulative_rows) in enumerate(splitters, start=1):
        weights = [weight for key, weight in rows if key <= upper_bound]
        assert (
            len(weights) == cumulative_rows
            and abs(sum(weights) - i * target_weight) <= 0.01 * target_weight
        )


def test_shards_are_balanced_and_only_hot_keys_are_split(spark, documents, tmp_path):
    rng = random.Random(1)
    hot_text = generate_text(rng, 30)
    texts = [generate_text(rng, rng.randrange(5, 60)) for _ in range(1000)]
    docs = documents(list(enumerate(texts * 2 + [hot_text] * 1000)))
    sharded_df = assign_shards(docs, 6, tolerance=0.04, range_bytes=40_000)
    rows = sharded_df.collect()

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6)) and max(
        shard_sizes.values()
    ) < 1.06 * min(shard_sizes.values())
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert_contiguous_slots(rows)

    plan = executed_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan

    write_shards(
        assign_shards(docs.repartition(7), 6, tolerance=0.04, range_bytes=40_000),
        str(tmp_path / "out"),
    )
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "shard", "slot"
    )
    assert written_rows == sorted_rows(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_assigns_shard_and_slot_to_all_edge_case_rows(documents, odd_rows):
    rows = assign_shards(documents(odd_rows), 24).collect()
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "extra")
        for doc_id, text in odd_rows
    ]
    assert sorted_rows(
        (row.doc_id, row.text, row.size, row.key) for row in rows
    ) == sorted_rows(expected)
    assert all(0 <= row.shard < 24 for row in rows)
    assert_contiguous_slots(rows)
