"""Tests for encoding, packing and token files: parity with `tokenizers` and exact round trips."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift.llm import packing, queries, token_files
from starsift.llm.packing import BestFitPacker, Piece
from starsift.llm.token_shards import ShardReader, pack_bits, unpack_bits
from starsift.llm.tokenizing import Encoder, Vocabulary
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_words

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [*"aZé'.,1 \n\t\xa0\u2003\u0301ßΣ日😀", "  ", "'s", "the", "<|endoftext|>"]


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def make_letter_vocabulary():
    """Build a word-level vocabulary with five token IDs: the words a to d and an unknown token."""
    tokenizer = Tokenizer(models.WordLevel(dict(zip("?abcd", range(5))), unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return Vocabulary(tokenizer.to_str(), end_id=5)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_encoding_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=0)
    encoder = Encoder(vocabulary.definition, max_cached_words=50)
    reference_encode = make_reference_encoder(vocabulary)
    assert encoder.by_words

    @example(["\n\n<|endoftext|>", "a \n<|endoftext|>\n\n b", "a\xa0 <|endoftext|>"])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [reference_encode(text)[:-1] for text in texts]

    assert_matches_reference(EDGE_CASE_TEXTS[1:])
    texts = st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
    settings(max_examples=300, deadline=None, database=None)(
        given(texts)(assert_matches_reference)
    )()


def test_packer_uses_best_fit_and_evicts_fullest_window():
    def get_piece_lengths(windows):
        return [[piece.length for piece in window.pieces] for window in windows]

    packer = BestFitPacker(
        capacity=10, open_windows=2, max_padding=10, sequence_ids=itertools.count()
    )
    closed_windows = packer.place(
        Piece(0, 0, n, bytes(4 * n)) for n in (5, 7, 2, 10, 6, 4)
    )
    assert get_piece_lengths(closed_windows) == [[10], [7, 2], [6, 4]]
    assert get_piece_lengths(packer.windows) == [[5]]


def assert_packed(pieces, expected, capacity):
    """Assert that the packing is valid and return its padding ratio.

    Every token of the expected (doc_id, ids) pairs must appear in exactly one piece, and
    sequences must be contiguous and within capacity.
    """
    actual = Counter(
        (p.doc_id, p.doc_tokens, position, token)
        for p in pieces
        for position, token in enumerate(unpack_token_ids(p.ids), p.start)
    )
    assert actual == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in expected
        for position, token in enumerate(ids)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packs_edge_case_rows_without_losing_tokens(spark):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0], end_id=0)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "another"), (None, "nameless")]
    docs_df = create_docs_df(spark, rows).selectExpr(
        "*", "1 AS ids", "'x' AS start", "2 AS leftover"
    )
    reference_encode = make_reference_encoder(vocabulary)
    expected = [(doc_id, reference_encode(text)) for doc_id, text in rows]
    assert_packed(packing.pack(docs_df, vocabulary, 64, 2).collect(), expected, 64)
    assert packing.pack(docs_df.limit(0), vocabulary).isEmpty()


@pytest.mark.parametrize(("max_padding", "most_waste"), [(2, 0.03), (100, 0.12)])
def test_padding_ratio_is_low_and_extra_splits_can_be_disabled(
    spark, max_padding, most_waste
):
    rng = random.Random(1)
    vocabulary = make_letter_vocabulary()
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(250))) for _ in range(600)]
    pieces = packing.pack(
        create_docs_df(spark, texts, 40), vocabulary, 100, 4, max_padding
    ).collect()
    expected = list(enumerate(map(make_reference_encoder(vocabulary), texts)))
    assert assert_packed(pieces, expected, 100) < most_waste
    assert max_padding < 100 or all(piece.start % 100 == 0 for piece in pieces)


def test_partial_sequences_are_merged_across_partitions_and_padded(spark):
    def pack_texts(*texts):
        pieces_df = packing.pack(
            create_docs_df(spark, texts), make_letter_vocabulary(), capacity=8
        )
        return [
            (*row[1:4], unpack_token_ids(row[4]))
            for row in collect_rows(packing.build_sequences(pieces_df, 9, 8))
        ]

    assert pack_texts("a b", "c", "") == [
        (6, [0, 1, 2], [0, 3, 5], [1, 2, 5, 3, 5, 5, 9, 9])
    ]
    assert pack_texts("a b", None) == [(4, [0, 1], [0, 3], [1, 2, 5, 5])]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 63, 64, 131):
        ids = np.random.default_rng(count).integers(1 << bits, size=count).astype("<u4")
        expected_int = sum(
            int(token) << bits * position for position, token in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_token_files_round_trip_edge_case_rows_in_order(
    spark, tmp_path, many_partitions
):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[1], end_id=1)
    output_dir = str(tmp_path / "out [1]")
    texts = [" ".join(generate_words(random.Random(n), n)) for n in range(40)]
    rows = [
        (-5, "first"),
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, "last"),
    ]
    docs_df = create_docs_df(spark, rows).selectExpr("*", "1 AS ids", "'x' AS start")
    assert token_files.write(docs_df, vocabulary, output_dir, block_ids=64).count() > 1
    encoded_docs = list(
        map(make_reference_encoder(vocabulary), (text for _, text in rows))
    )
    starts = itertools.accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, encoded_docs)
    ]

    def read_rows(*id_range):
        stored_rows = token_files.read(spark, output_dir, id_range or None).collect()
        return [
            (*row[:3], unpack_token_ids(row.ids))
            for row in sorted(stored_rows, key=lambda row: row.start)
        ]

    assert read_rows() == expected
    assert read_rows(5, 20) == expected[7:23]
    with pytest.raises(FileExistsError):
        token_files.write(docs_df, vocabulary, output_dir)
    token_files.write(docs_df.limit(0), vocabulary, str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).isEmpty()


def test_shard_uses_minimum_bit_width_and_supports_random_access(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = make_letter_vocabulary()
    text = " ".join(rng.choices("abcd", k=9_999))
    [shard] = token_files.write(
        create_docs_df(spark, [text]), vocabulary, str(tmp_path), 512
    ).collect()
    assert (tmp_path / shard.name).stat().st_size < 10_000 * 3 / 8 + 300
    ids = make_reference_encoder(vocabulary)(text)
    with pa.OSFile(str(tmp_path / shard.name)) as file:
        reader = ShardReader(file)
        assert (reader.bits, reader.document(0).tolist()) == (3, ids)
        for start, stop in (
            sorted(rng.choices(range(10_001), k=2)) for _ in range(100)
        ):
            assert reader.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader((tmp_path / shard.name).read_bytes()[:-1]))


def test_read_ignores_shards_from_failed_task_attempts(spark, tmp_path):
    class CrashingVocabulary(Vocabulary):
        def encoder(self, spark):
            encode = super().encoder(spark)

            def encode_then_crash(batches):
                yield from encode(batches)
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

            return encode_then_crash

    vocabulary = CrashingVocabulary(make_letter_vocabulary().definition, end_id=5)
    n_committed_shards = token_files.write(
        create_docs_df(spark, ["a b"] * 3), vocabulary, str(tmp_path)
    ).count()
    assert len(list(tmp_path.glob("*.bin"))) == 2 * n_committed_shards
    assert [
        row[:2] for row in collect_rows(token_files.read(spark, str(tmp_path)))
    ] == [
        (0, 0),
        (1, 3),
        (2, 6),
    ]


def test_queries_match_reference_on_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    expected_packed, expected_stored = (
        dict(
            zip(
                table["doc_id"],
                map(
                    make_reference_encoder(Vocabulary.load(name, end_id)), table["text"]
                ),
            )
        )
        for end_id, name in enumerate(TOKENIZER_FILES)
    )
    pieces = queries.pack_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, expected_packed.values())
    )
    assert all(
        p.ids_crc32 == checksum(expected_packed[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    starts = itertools.accumulate(map(len, expected_stored.values()), initial=0)
    assert collect_rows(queries.token_file_round_trip(spark, data_dir)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(expected_stored.items(), starts)
    ]
