import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import executed_plan, sorted_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, make_skewed_id_rows
from tillhouse.llm.line_dedup import build_line_index, remove_frequent_lines
from tillhouse.llm.perfect_hash import CountTable


def brute_force(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.strip(" \t\n\v\f\r").encode().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    result = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted_rows(result)


@pytest.mark.parametrize("n_keys", [0, 1, 64, 50_000])
def test_count_table_uses_compact_minimal_perfect_hash(n_keys):
    keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, n_keys, 2)
    )
    keys[:2, 0] = 7
    counts = np.arange(n_keys) + 2
    table = CountTable(*CountTable.build(keys, counts).columns)
    assert sorted(table.places(keys)) == list(range(n_keys))
    assert np.array_equal(table.counts_of(keys), counts)
    assert not table.counts_of(absent_keys).any()
    assert 8 * len(table.columns[1]) < 4 * n_keys + 256


def test_map_side_and_shuffle_lookups_match_brute_force_across_thresholds(documents):
    rng = random.Random(0)
    common_lines = [generate_text(rng, 4) for _ in range(150)] + ["", "É", "é"]
    transforms = [str, str.upper, " {}\t\r".format]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    *(
                        rng.choice(transforms)(line)
                        for line in rng.choices(common_lines, k=6)
                    ),
                    "Footer",
                ]
            ),
        )
        for doc_id in range(300)
    ] + [(300, "only here\n" * 50)]
    docs = documents(rows)
    index = build_line_index(docs, shard_keys=40)
    assert index.n_shards > 3

    map_side_df = remove_frequent_lines(docs, 10, index)
    assert collect_sorted_rows(map_side_df) == brute_force(rows, 10)
    assert "Exchange" not in executed_plan(map_side_df)
    assert collect_sorted_rows(
        remove_frequent_lines(docs, 12, index, resident_bytes=0)
    ) == brute_force(rows, 12)


def test_shuffle_lookup_handles_skewed_doc_ids(documents):
    rng = random.Random(1)
    lines = [generate_text(rng, 4) for _ in range(200)]
    rows = make_skewed_id_rows(
        ["\n".join(rng.choices(lines, k=5)) for _ in range(300)], None
    )
    assert collect_sorted_rows(
        remove_frequent_lines(documents(rows), 8, resident_bytes=0)
    ) == brute_force(rows, 8)


@pytest.mark.parametrize("resident_bytes", [0, 1 << 20])
def test_edge_case_rows_match_brute_force(documents, odd_rows, resident_bytes):
    cleaned_df = remove_frequent_lines(
        documents(odd_rows), 2, resident_bytes=resident_bytes
    )
    assert collect_sorted_rows(cleaned_df) == brute_force(odd_rows, 2)
