import random
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import by_id, generate_text
from tillhouse.llm.packing import find_optimal_splits, pack_documents
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.tokens import tokenizer_file


def test_optimal_splits_match_brute_force_minimum_cost():
    rng, max_length = random.Random(0), 10
    for _ in range(150):
        positions = [0, *accumulate(rng.choices(range(1, 8), k=9))]
        penalties = {position: rng.choice([0, 3, 12]) for position in positions}
        costs = {
            splits: sum(
                max_length - (stop - start) + penalties[stop]
                for start, stop in pairwise(splits)
            )
            for n_inner in range(9)
            for splits in (
                (0, *inner, positions[-1])
                for inner in combinations(positions[1:-1], n_inner)
            )
            if all(stop - start <= max_length for start, stop in pairwise(splits))
        }
        assert costs[
            tuple(find_optimal_splits(positions, list(penalties.values()), max_length))
        ] == min(costs.values())


def test_sequences_contain_every_token_once_in_order(documents, odd_rows):
    path = tokenizer_file(BYTE_TOKENIZER)
    packed_df = pack_documents(
        documents(odd_rows[::-1]), path, end_id=1, length=256, range_bytes=100_000
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in sorted(odd_rows, key=by_id):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        ]
    assert expected == [
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    ]
    for _, sequence_chunks in groupby(chunks, key=lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 256


def test_splits_at_sentence_boundaries_unless_sentence_is_too_long(documents):
    rng = random.Random(2)
    path = tokenizer_file(BYTE_TOKENIZER)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(900))) for doc_id in range(200)
    ] + [(200, "word " * 9000)]
    chunks = pack_documents(documents(rows), path, end_id=1).collect()

    period_id = Tokenizer.from_file(path).token_to_id(".")
    non_final_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length < chunk.doc_tokens
    ]
    mid_sentence_doc_ids = {
        chunk.doc_id
        for chunk in non_final_chunks
        if np.frombuffer(chunk.token_ids, "<u4")[-1] != period_id
    }
    assert mid_sentence_doc_ids == {200}
    assert sum(chunk.length for chunk in chunks) > 0.97 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
