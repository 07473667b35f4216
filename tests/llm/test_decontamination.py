import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.helpers import sorted_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text
from tillhouse.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    find_contamination,
    has_common_ngram,
    build_word_masks,
)
from tillhouse.llm.documents import select_id_and_text
from tillhouse.llm.latent_space import Passages, Vocabulary, fit_latent_space
from tillhouse.llm.queries import benchmark_leaks, read
from tillhouse.llm.words import Words

BENCHMARK_SCHEMA = "item_id long, text string"


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(6), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for i, right_word in enumerate(right):
                row.append(
                    prev_row[i] + 1
                    if left_word == right_word
                    else max(row[-1], prev_row[i + 1])
                )
        assert lcs_length(build_word_masks(left), right) == row[-1]


def test_has_common_ngram_matches_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            bytes(rng.choices(range(2), k=rng.randrange(length_limit)))
            for length_limit in (65, 150)
        )
        ngram_size = rng.randrange(1, 16)
        expected = any(
            left[start : start + ngram_size] in right
            for start in range(len(left) - ngram_size + 1)
        )
        assert has_common_ngram(build_word_masks(left), right, ngram_size) == expected


def test_vocabulary_maps_terms_to_unique_columns_and_oov_terms_to_unknown():
    terms = np.unique(
        np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    )
    vocabulary = Vocabulary(terms)
    assert vocabulary.columns(terms).tolist() == list(range(len(terms)))
    assert set(vocabulary.columns(terms + 1).tolist()) == {vocabulary.unknown}


def test_latent_space_approximates_exact_svd(documents):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(6)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=32)) for _ in range(400)]
    queries = pa.array([" ".join(topic) for topic in topics])
    latent_space = fit_latent_space(
        select_id_and_text(documents(list(enumerate(texts)))), queries, rank=6
    )

    columns = Passages(pa.array(texts), latent_space.vocabulary).columns()
    term_counts = np.array([np.bincount(row, minlength=73) for row in columns])[:, :-1]
    idf = 1 + np.log(401 / (1 + (term_counts > 0).sum(axis=0)))
    basis = latent_space.term_vectors[:-1] / idf[:, None]
    np.testing.assert_allclose(basis.T @ basis, np.eye(6), atol=1e-4)
    svd_energy = np.square(np.linalg.svd(term_counts * idf, compute_uv=False)[:6]).sum()
    assert np.square(term_counts * idf @ basis).sum() > 0.9 * svd_energy


def test_detects_verbatim_and_paraphrased_items_across_blocks(frame, documents):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randrange(20, 60)) for _ in range(80)]
    transforms = [
        str,
        lambda item: item.upper().replace(" ", " —\n"),
        lambda item: replace_random_words(rng, item, 0.25),
    ]
    leaks = [
        f"{generate_text(rng, rng.randrange(99))} {transform(item)} {generate_text(rng, 40)}"
        for transform in transforms
        for item in items
    ]
    reversed_items = [" ".join(reversed(item.split())) for item in items]
    docs = documents(
        list(
            enumerate(
                leaks + reversed_items + [generate_text(rng, 300) for _ in range(200)]
            )
        )
    )

    result_df = find_contamination(
        docs,
        frame(BENCHMARK_SCHEMA, list(enumerate(items))),
        ContaminationConfig(block_bytes=12_000),
    )
    flagged = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    )
    assert all(
        doc_id < len(leaks) and item_ids == [doc_id % 80]
        for doc_id, item_ids in flagged
    )
    hits_by_transform = Counter(doc_id // 80 for doc_id, _ in flagged)
    assert (
        hits_by_transform[0] == hits_by_transform[1] == 80
        and hits_by_transform[2] >= 0.9 * 80
    )


def test_detects_weak_match_only_with_answer_and_excerpt_of_long_item(frame, documents):
    rng = random.Random(2)
    question = generate_text(rng, 30)
    essay = generate_text(rng, 500)
    paraphrase = " ".join([*question.split()[:8], "well", *question.split()[8:16]])
    benchmark_df = frame(
        f"{BENCHMARK_SCHEMA}, answer string",
        [(1, question, "Forty-two moons"), (2, essay, None)],
    )
    rows = [
        (1, f"{paraphrase} so forty two moons"),
        (2, f"{paraphrase} so nine moons"),
        (3, " ".join(essay.split()[300:380])),
    ]
    assert collect_sorted_rows(
        find_contamination(documents(rows), benchmark_df),
        "doc_id",
        "item_id",
        "answer_found",
    ) == [
        (1, 1, True),
        (2, None, None),
        (3, 2, False),
    ]


def test_flags_13_gram_overlap_but_not_12_gram(frame, documents):
    rng = random.Random(4)
    items = [generate_text(rng, rng.randrange(40, 200)) for _ in range(60)]
    texts = []
    for n_words in (13, 12):
        for words in map(str.split, items):
            start = rng.randrange(len(words) - n_words + 1)
            quote = " ".join(words[start : start + n_words])
            texts.append(
                f"{generate_text(rng, rng.randrange(60))} quote {quote} unquote {generate_text(rng, 40)}"
            )
    result_df = find_contamination(
        documents(list(enumerate(texts))),
        frame(BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    flagged = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    )
    assert all(item_ids == [doc_id] for doc_id, item_ids in flagged)
    assert len(flagged) == len(items)


def test_detects_short_items_surrounded_by_benchmark_vocabulary(frame, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.sample(words, 6)) for _ in range(200)]
    texts = [
        " ".join(
            [
                *rng.choices(words, k=rng.randrange(20, 60)),
                item,
                *rng.choices(words, k=40),
            ]
        )
        for item in items
    ]
    result_df = find_contamination(
        documents(list(enumerate(texts))),
        frame(BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert result_df.filter("array_contains(item_ids, doc_id)").count() == len(items)


def test_passage_projection_uses_binary_term_frequency():
    texts = pa.array(["a b c", "", "a " * 20 + "b c " * 6, "c c"])
    vocabulary = Vocabulary(Words.folded(texts).hashes())
    ((_, vectors),) = Passages(texts, vocabulary).project(np.eye(4, 3))
    assert np.sort(vectors).tolist() == [[1, 1, 1], [0, 0, 0], [1, 1, 1], [0, 0, 1]]


def test_detects_items_padded_with_repeated_word(frame, documents):
    # The repeated-word texts are synthetic test data.
    rng = random.Random(6)
    items = [generate_text(rng, n_words) for n_words in range(5, 45)]
    paraphrases = [
        " ".join(word if i % 4 else "hm" for i, word in enumerate(item.split()))
        for item in items
    ]
    injected_items = [*enumerate(items), *list(enumerate(paraphrases))[15:]]
    rows = [
        (n, f"{'nt ' * rng.randrange(40, 80)}{text}{' nt' * rng.choice([0, 50])}")
        for n, text in injected_items
    ]
    clean_rows = [(doc_id, generate_text(rng, 300)) for doc_id in range(100, 200)]
    benchmark_df = frame(
        BENCHMARK_SCHEMA, list(enumerate([*items, f"{generate_text(rng, 20)} nt"]))
    )
    result_df = find_contamination(documents(rows + clean_rows), benchmark_df)
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    ) == sorted((n, [n]) for n, _ in rows)


def test_detects_exact_match_at_any_offset_regardless_of_cosine_similarity(
    frame, documents
):
    rng = random.Random(7)
    items = [generate_text(rng, n_words) for n_words in (5, 12, 13, 33, 150)]
    filler_words = [f"w{i}" for i in range(300)]
    rows = [
        (
            item_id,
            " ".join(
                [
                    *rng.sample(filler_words, prefix_len),
                    item,
                    *rng.sample(filler_words, suffix_len),
                ]
            ),
        )
        for item_id, item in enumerate(items)
        for prefix_len in range(50)
        for suffix_len in (0, 30)
    ]
    benchmark_df = frame(
        BENCHMARK_SCHEMA, list(enumerate([*items, " ".join(filler_words)]))
    )
    config = ContaminationConfig(min_cosine=math.inf)
    result_df = find_contamination(documents(rows), benchmark_df, config)
    assert collect_sorted_rows(result_df, "doc_id", "item_ids", "overlap") == [
        (item_id, [item_id], 1.0) for item_id, _ in rows
    ]


def test_ngram_detection_on_full_block_matches_brute_force(frame, documents):
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]

    rng = random.Random(8)
    items = [generate_text(rng, 64 + i % 100).split() for i in range(680)]
    texts = []
    assert (
        0.95
        < sum(len(" ".join(words).encode()) for words in items)
        / ContaminationConfig().block_bytes
        <= 1
    )
    for words in items:
        start = rng.choice([0, rng.randrange(len(words) - 12), len(words) - 13])
        quote = words[start : start + rng.choice([12, 13, 13, 16])]
        texts.append(
            [
                *generate_text(rng, rng.randrange(70)).split(),
                *quote,
                *generate_text(rng, rng.choice([0, 40])).split(),
            ]
        )
    item_by_ngram = {
        ngram: item_id
        for item_id, words in enumerate(items)
        for ngram in get_ngrams(words)
    }
    expected = [
        sorted(
            {
                item_by_ngram[ngram]
                for ngram in get_ngrams(words)
                if ngram in item_by_ngram
            }
        )
        for words in texts
    ]

    docs = documents(list(enumerate(map(" ".join, texts))))
    result_df = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    )
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == list(
        enumerate(expected)
    )


def test_stopword_only_overlap_is_not_flagged(frame, documents):
    rng = random.Random(3)
    stopwords = "the to of is was that it and in a".split()
    filler = " ".join(rng.choices(stopwords, k=12))
    rows = [(1, f"{filler} zebra quartz violin glacier mango"), (2, filler)]
    rows += [
        (doc_id, " ".join(rng.choices(stopwords, k=200))) for doc_id in range(3, 100)
    ]
    result_df = find_contamination(
        documents(rows),
        frame(BENCHMARK_SCHEMA, rows[:1]),
        ContaminationConfig(min_cosine=0.1),
    )
    assert collect_sorted_rows(result_df.filter("contaminated"), "doc_id") == [(1,)]


def test_handles_edge_cases_in_documents_and_benchmark(frame, documents, odd_rows):
    shared_text = dict(EDGE_CASE_ROWS)[4]
    suffix = " ".join(dict(EDGE_CASE_ROWS)[8].split()[-30:])
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [
            (1, shared_text),
            (1, shared_text),
            (None, suffix),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
    )
    expected = [
        (
            doc_id,
            shared_text in (text or "") or suffix in (text or ""),
            [1] * (shared_text in (text or "")),
        )
        for doc_id, text in odd_rows
    ]
    result_df = find_contamination(documents(odd_rows), benchmark_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "item_ids"
    ) == sorted_rows(expected)


def test_empty_or_punctuation_only_benchmark_flags_nothing(frame, documents):
    for items in ([], [(1, "?!")]):
        result_df = find_contamination(
            documents([(1, "some text ?!")]), frame(BENCHMARK_SCHEMA, items)
        )
        assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [(1, False)]


def test_contamination_in_generated_dataset_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs, items = (
        [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower())))
            for row in read(spark, sf_dir, table).collect()
        ]
        for table in ("documents", "benchmark")
    )
    expected = [
        (doc_id, [item_id for item_id, item in sorted(items) if item in text])
        for doc_id, text in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted_rows(
        benchmark_leaks(spark, sf_dir), "doc_id", "item_ids"
    ) == sorted(expected)
