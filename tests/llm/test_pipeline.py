import random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.helpers import sorted_rows, collect_sorted_rows, write_parquet
from tests.llm.corpus import SCHEMA, by_id, generate_text

N_CLEAN = 300
FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus of clean documents followed by ones for each filter to drop. The toxic terms are synthetic."""
    rng = random.Random(3)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    item = generate_text(rng, 40)
    clean_texts = [generate_text(rng, 3000)] + [
        generate_text(rng, 120) for _ in range(N_CLEAN - 1)
    ]
    toxic_texts = [
        f"{generate_text(rng, 50)} zzarf {generate_text(rng, 50)} grobnik"
        for _ in range(50)
    ]
    duplicates_and_leaks = [
        clean_texts[1],
        clean_texts[2].replace(" ", "\n"),
        f"{clean_texts[0]} more",
        f"{generate_text(rng, 200)} {item}",
    ]
    tables = {
        "documents": (
            SCHEMA,
            list(enumerate(clean_texts + toxic_texts + duplicates_and_leaks)),
        ),
        "labels": (
            "doc_id long, toxic int",
            [(n, int(n >= N_CLEAN)) for n in range(N_CLEAN + 40)],
        ),
        "benchmark": ("item_id long, text string", [(0, item)]),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(corpus_dir / f"{name}.parquet", StructType.fromDDL(schema), rows)
    return str(corpus_dir)


def test_pipeline_packs_exactly_the_clean_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(N_CLEAN)
    ]


@pytest.mark.parametrize("name", FILTERS)
def test_filter_handles_edge_case_rows_and_preserves_schema(
    spark, folder, documents, odd_rows, name
):
    dedup_sort_keys = {
        "exact_dedup": lambda row: (-len(row[1] or ""), by_id(row)),
        "simhash_near_dedup": by_id,
    }
    expected = odd_rows
    if name in dedup_sort_keys:
        lowest_priority_first = sorted(
            odd_rows, key=dedup_sort_keys[name], reverse=True
        )
        expected = {
            (text or "").strip(): (doc_id, text)
            for doc_id, text in lowest_priority_first
        }.values()

    docs = documents(odd_rows)
    filtered_df = FILTERS[name](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sorted_rows(expected)


def test_packing_includes_all_edge_case_rows(spark, folder, documents, odd_rows):
    packed_df = corpus_pipeline.pack(spark, documents(odd_rows), folder)
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == sorted_rows(
        row[:1] for row in odd_rows
    )
