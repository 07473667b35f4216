import random

from tests.helpers import executed_plan, sorted_rows, collect_sorted_rows
from tests.llm.corpus import (
    by_id,
    replace_random_words,
    generate_text,
    make_skewed_id_rows,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.words import Words

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    first_seen, result = {}, []
    for doc_id, text in sorted(rows, key=by_id):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                != doc_id
            ):
                removed_indices.update(range(start, start + window))
        deduplicated_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append(
            (doc_id, deduplicated_text.decode(), len(words), len(removed_indices))
        )
    return sorted_rows(result)


def test_word_hash_uses_every_byte_and_ignores_context():
    unique_words = [b"a" * size for size in range(1, 50)] + [
        b"a" * n + b"b" + b"a" * (45 - n) for n in range(46)
    ]
    hashes = (
        Words([b" ".join(unique_words), b"", b"\n\t".join(reversed(unique_words))])
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(unique_words) and hashes == hashes[::-1]


def test_duplicates_near_duplicates_and_frequent_passage_match_brute_force(
    documents, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    rng = random.Random(0)
    frequent_passage = generate_text(rng, 55)
    long_text = generate_text(rng, 900)
    long_word = "x" * 400_000
    texts = [
        f"{generate_text(rng, 5)} {frequent_passage} {generate_text(rng, 5)}"
        for _ in range(700)
    ]
    texts += [
        f"{generate_text(rng, offset)} {replace_random_words(rng, long_text, 0.02)}"
        for offset in range(20)
    ] + [long_text] * 3
    texts += ["la " * count for count in (12, 13, 600, 700)] + [
        f"{'a ' * 12}{long_word}{suffix}" for suffix in "yyz"
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(
        documents(rows), keep_layout=False, shard_words=3000, bucket_text_bytes=200_000
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force(rows, 13)


def test_densely_overlapping_repeats_match_brute_force(documents, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randrange(60))))
        for doc_id in rng.sample(range(150), 150)
    ]
    result_df = remove_repeated_passages(documents(rows), window=5, keep_layout=False)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force(rows, 5)


def test_null_id_rows_are_routed_only_to_their_own_shards(
    spark, documents, monkeypatch
):
    n_excerpts = spark.sparkContext.accumulator(0)
    original_cut_excerpts = substring_dedup._cut_excerpts

    def cut_excerpts_spy(*row, window):
        for excerpt in original_cut_excerpts(*row, window=window):
            n_excerpts.add(1)
            yield excerpt

    monkeypatch.setattr(substring_dedup, "_cut_excerpts", cut_excerpts_spy)
    rng = random.Random(2)
    texts = [generate_text(rng, 30) for _ in range(600)]
    texts[::3] = [
        f"{generate_text(rng, rng.randrange(600))} {passage}" for passage in texts[1::3]
    ]
    rows = make_skewed_id_rows(texts, None)
    result_df = remove_repeated_passages(
        documents(rows), keep_layout=False, shard_words=100
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force(rows, 13)
    assert 0 < n_excerpts.value < len(rows)


def test_text_column_is_shuffled_once(spark, documents, set_conf, tmp_path):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    documents(
        make_skewed_id_rows([generate_text(random.Random(3), 20)] * 9, None)
    ).write.parquet(str(tmp_path / "docs"))
    plan = executed_plan(
        remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )


def test_edge_case_rows_match_brute_force(documents, odd_rows):
    result_df = remove_repeated_passages(documents(odd_rows), keep_layout=False)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force(odd_rows, 13)


def test_preserves_whitespace_around_retained_words(documents):
    rows = [(1, " a  b\nc "), (2, "\tTitle\n\na b\tc  end\n"), (3, "a b C")]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(rows), window=3), "doc_id", "text", "removed"
    ) == [
        (1, " a  b\nc ", []),
        (2, "\tTitle\n\nend\n", [(1, 4)]),
        (3, "a b C", []),
    ]
