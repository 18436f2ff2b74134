"""Tests for chunk-based SentencePiece encoding, against the library's output on full texts."""

import random
import struct

import pytest
import sentencepiece

from gridspread.llm import pieces
from gridspread.llm.pieces import PieceModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import records

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "\n",
    "\t",
    "▁",
    "the",
    "of",
    "Straße",
    "1234",
    "<s>",
    "<0x41>",
    "\x00",
    "😀",
    "�",
]
ROWS = [
    *(
        (seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 25)))
        for seed in range(400)
    ),
    *EDGE_CASE_ROWS,
]

# Protobuf fields appended to a model file to add a two-word piece or enable removal of extra whitespace.
MULTI_WORD_PIECE = (
    b"\x0a\x12\x0a\x0b" + "▁of▁the".encode() + b"\x15" + struct.pack("<f", -1.0)
)
TRIM_WHITE_SPACE = b"\x1a\x02\x20\x01"


@pytest.mark.parametrize(
    "change, blocks_per_salt",
    [(b"", 3), (b"", 50), (MULTI_WORD_PIECE, 50), (TRIM_WHITE_SPACE, 50)],
)
def test_encode_and_decode_match_sentencepiece(
    spark, tmp_path, monkeypatch, change, blocks_per_salt
):
    monkeypatch.setattr(pieces, "BLOCKS_PER_SALT", blocks_per_salt)
    (tmp_path / "changed.model").write_bytes(PieceModel().proto + change)
    model = PieceModel(str(tmp_path / "changed.model"))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    rows = [*ROWS, (500, "out of the way")]
    assert (32_000 in reference.encode(rows[-1][1])) == (change == MULTI_WORD_PIECE)

    encoded = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = sort_rows((*row, reference.decode(row[1])) for row in encoded)
    docs = documents(spark, rows)
    for result in (
        model.decode(model.encode(docs)),
        model.encode(docs, and_decode=True),
    ):
        assert records(result, "doc_id", "ids", "decoded") == expected


def test_tokenizes_each_distinct_chunk_once_across_blocks(spark, monkeypatch):
    n_tokenized = spark.sparkContext.accumulator(0)

    class CountingProcessor(sentencepiece.SentencePieceProcessor):
        def encode(self, chunks, **options):
            assert {chunk.decode() for chunk in chunks} <= {"▁to", "▁be", "▁▁to", "▁"}
            n_tokenized.add(len(chunks))
            return super().encode(chunks, **options)

    monkeypatch.setattr(pieces, "SentencePieceProcessor", CountingProcessor)
    PieceModel().encode(
        documents(spark, list(enumerate(["to be  to", "to ", None] * 100)))
    ).collect()
    assert n_tokenized.value == 4


def test_encodes_all_slices_of_large_block(spark):
    model, session = PieceModel(), spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    rows = [
        (0, None),
        (1, generate_text(1, 1000) * 400),
        (2, ""),
        (3, generate_text(3, 1000) * 400),
        (4, generate_text(1, 10)),
    ]
    expected = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert records(model.encode(documents(session, rows)), "doc_id", "ids") == expected


def test_encode_and_decode_handle_empty_and_null_input(spark):
    model = PieceModel()
    assert model.decode(model.encode(documents(spark, []))).collect() == []
    assert records(
        model.encode(documents(spark, [(1, None)]), add_end=False), "ids"
    ) == [([],)]
    assert records(
        model.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids")), "decoded"
    ) == [("",)]
