"""Best-fit and balanced packing preserve every token ID and follow their placement rules."""

import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer, pre_tokenizers

from inktrail.llm import queries, tokens
from inktrail.llm.packing import AttentionCost, balance, pack_balanced
from inktrail.llm.token_shards import (
    best_fit_decreasing,
    load_shard,
    write_token_shards,
)
from inktrail.llm.tokens import Encoder, Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support.compare import assert_same_rows
from tests.support.rows import read_rows

BYTE_BPE_VOCAB = Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"), 50256)
WORD_BPE_VOCAB = Vocabulary(
    resolve_tokenizer_path("word_bpe_49k.json"), 2, specials_as_text=False
)
ROWS = [(n, prose(Random(n).randint(1, 120), n)) for n in range(300)] + edge_case_rows()

fragments = some.sampled_from(
    [*" \n\t\r\x0b\x1c\x85\xa0 　~'.,1éΣ語😀́", "'s", " the", "Ab", "<|endoftext|>"]
)
texts = some.lists(
    some.lists(fragments | some.just(" "), max_size=25).map("".join), min_size=1
)


def reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    eos_id = vocabulary.end_id
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def enumerate_token_ids(rows, vocabulary):
    encode = reference_tokenizer(vocabulary)
    return [
        (doc_id, *pair) for doc_id, text in rows for pair in enumerate(encode(text))
    ]


def encode_batch(encoder, batch):
    docs = pa.record_batch({"doc_id": range(len(batch)), "text": batch})
    pieces = pa.Table.from_batches(encoder.pieces([docs], 10**6))
    return [
        np.frombuffer(ids, encoder.dtype).tolist() for ids in pieces["ids"].to_pylist()
    ]


@pytest.mark.parametrize(
    "vocabulary", [BYTE_BPE_VOCAB, WORD_BPE_VOCAB], ids=["bytes", "words"]
)
def test_cached_word_encoding_matches_full_text_encoding(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(tokens, "WORD_MEMORY_BYTES", 5000)
    encoder = Encoder(spark, vocabulary)
    encode = reference_tokenizer(vocabulary)
    assert encoder.by_words

    @settings(max_examples=300, deadline=None, database=None)
    @given(texts)
    def assert_matches_reference(batch):
        assert encode_batch(encoder, batch) == list(map(encode, batch))

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE_VOCAB.path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    vocabulary = Vocabulary(path, end_id=70_000)
    batch = ["a\nb c", "", "a\nb c"]
    encoder = Encoder(spark, vocabulary)
    assert not encoder.by_words and encoder.dtype.itemsize == 4
    assert encode_batch(encoder, batch) == list(
        map(reference_tokenizer(vocabulary), batch)
    )


@settings(deadline=None, database=None)
@given(some.lists(some.integers(1, 64)))
def test_segment_tree_best_fit_matches_linear_scan(sizes):
    capacities = []
    for size in sorted(sizes, reverse=True):
        capacities.append(64)
        capacities.remove(
            best_fit := min(capacity for capacity in capacities if capacity >= size)
        )
        capacities = [
            capacity for capacity in [*capacities, best_fit - size] if capacity < 64
        ]
    bins = best_fit_decreasing(sizes, 64)
    assert sorted(
        64 - sum(sizes[item] for item in members) for members in bins
    ) == sorted(capacities)
    assert sorted(item for members in bins for item in members) == list(
        range(len(sizes))
    )


def test_shards_preserve_token_ids_boundaries_and_positions(spark, tmp_path):
    folder = tmp_path / "shards [1]"
    sequences = write_token_shards(
        documents(spark, ROWS), str(folder), BYTE_BPE_VOCAB, 256, 5000
    ).collect()
    actual = []
    for row in sequences:
        ids, positions = (
            np.frombuffer(data, "<u2") for data in (row.input_ids, row.position_ids)
        )
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[-1] == row.n_tokens
        assert (
            set(ids[row.n_tokens :]) <= {50256} and not positions[row.n_tokens :].any()
        )
        for doc_id, start, (a, b) in zip(
            row.doc_ids, row.doc_starts, pairwise(row.cu_seqlens)
        ):
            assert positions[a:b].tolist() == list(range(b - a)) and start % 256 == 0
            actual += [(doc_id, *pair) for pair in enumerate(ids[a:b].tolist(), start)]
    assert_same_rows(actual, enumerate_token_ids(ROWS, BYTE_BPE_VOCAB))
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        < 1.03 * len(actual) / 256
    )

    shards = [load_shard(str(path)) for path in Path(folder).glob("*.parquet")]
    loaded = [ids.tobytes() for shard in shards for ids in shard.input_ids]
    assert sorted(loaded) == sorted(bytes(row.input_ids) for row in sequences)


@settings(deadline=None, database=None)
@given(some.lists(some.integers(1, 64)), some.integers(1, 70))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(sizes, min_cut):
    cost = AttentionCost(1)
    seq_lengths = defaultdict(int)
    seq_costs = defaultdict(float)
    placements = balance(sizes, 64, cost, min_cut)
    for placement in placements:
        candidate_costs = [
            seq_costs[seq]
            for seq in seq_lengths
            if seq_lengths[seq] + placement.size <= 64
        ]
        assert seq_costs[placement.sequence] <= min(candidate_costs, default=0)
        assert (
            placement.offset == seq_lengths[placement.sequence] <= 64 - placement.size
        )
        assert placement.size >= min(min_cut, sizes[placement.item])
        seq_lengths[placement.sequence] += placement.size
        seq_costs[placement.sequence] += cost(placement.size)
    covered = sorted((p.item, p.skipped + n) for p in placements for n in range(p.size))
    assert covered == [
        (item, n) for item, size in enumerate(sizes) for n in range(size)
    ]


def test_balanced_packing_has_lower_cost_variance_than_best_fit():
    rng = Random(1)
    cost = AttentionCost()
    balanced_costs = defaultdict(float)
    sizes = [min(2500, int(rng.lognormvariate(6, 0.8)) + 1) for _ in range(4000)]
    for placement in balance(sizes, 4096, cost, 32):
        balanced_costs[placement.sequence] += cost(placement.size)
    best_fit_costs = [
        sum(cost(sizes[n]) for n in members)
        for members in best_fit_decreasing(sizes, 4096)
    ]
    assert max(balanced_costs.values()) < max(best_fit_costs) and len(
        balanced_costs
    ) < 1.01 * len(best_fit_costs)
    assert (
        pstdev(sorted(balanced_costs.values())[1:])
        < pstdev(sorted(best_fit_costs)[1:]) / 2
    )


def test_balanced_sequences_preserve_token_ids_without_gaps(spark):
    rows = ROWS + [(7, prose(20, 7))] * 3000
    pieces = pack_balanced(
        documents(spark, rows), WORD_BPE_VOCAB, 256, min_cut=8, shard_tokens=20_000
    )
    actual = []
    seq_lengths = defaultdict(int)
    shard_sizes = defaultdict(int)
    for row in pieces.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) and row.offset == seq_lengths[
            row.sequence_id
        ] <= 256 - len(ids)
        seq_lengths[row.sequence_id] += row.length
        shard_sizes[row.sequence_id >> 32] += row.length
        actual += [(row.doc_id, *pair) for pair in enumerate(ids, row.start)]
    assert_same_rows(actual, enumerate_token_ids(rows, WORD_BPE_VOCAB))
    assert (
        len(seq_lengths) < 1.04 * len(actual) / 256
        and max(shard_sizes.values()) < 28_000
    )


def test_sample_corpus_packing_plan_is_correct_and_dense(spark, sample_folder):
    encode = reference_tokenizer(WORD_BPE_VOCAB)
    token_ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_rows(sample_folder, "documents")
    }
    plan = queries.packing_plan(spark, sample_folder).collect()
    for piece in plan:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in plan)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in plan})


def test_empty_input_produces_no_sequences(spark, tmp_path):
    docs = documents(spark, [])
    assert pack_balanced(docs, WORD_BPE_VOCAB).isEmpty()
    assert write_token_shards(docs, str(tmp_path / "shards"), BYTE_BPE_VOCAB).isEmpty()
    assert not any(
        len(load_shard(str(path)).input_ids) for path in tmp_path.glob("*/*.parquet")
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, 'vik ' || string(X'FF') AS text")
    ids = np.frombuffer(pack_balanced(docs, BYTE_BPE_VOCAB).first().ids, "<u4")
    assert ids.tolist() == reference_tokenizer(BYTE_BPE_VOCAB)("vik \ufffd")
