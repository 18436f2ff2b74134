"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A chunk is a word of the normalised text plus its leading whitespace markers. If no piece in the vocabulary
spans a word and the following marker, a text's token ids are the concatenation of its chunks' ids. For any
other model, the whole text is treated as one chunk.

1. Each block of documents hash-partitions its distinct chunks into one lookup request per bucket.
2. Each bucket tokenises every distinct chunk once and returns the ids to the blocks in request order.
3. Each block joins the responses back to its chunk positions.

A frequent word such as "the" is therefore shuffled once per block rather than once per occurrence. Buckets are
salted with the block id divided by BLOCKS_PER_SALT, which bounds bucket size regardless of corpus size.
"""

import itertools
import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridspread.llm.arrays import (
    to_list_array,
    hash_to_bucket,
    to_binary_array,
    from_list_array,
    lengths_to_offsets,
    decompress_array,
    run_offsets,
    compress_array,
)
from gridspread.llm.blocks import Blocks
from gridspread.llm.groups import group_by_bucket
from gridspread.llm.rows import annotate
from gridspread.llm.text import iter_batch_slices, hash_byte_ranges, to_utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCKS_PER_SALT = 256
_BUCKETS_PER_SALT = 64
_MARKER = "▁"
_MESSAGE = "block int, bucket int, n_chunks long, lengths binary, contents binary"
# Appending these fields to a serialised model overrides its normaliser settings: no character map, no dummy
# prefix and no whitespace removal.
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """A SentencePiece model, loaded by default from DEFAULT_MODEL in the TOKENIZER_DIR directory.

    The file is read on the driver and serialised to the executors with the job.
    """

    def __init__(self, path: str | None = None) -> None:
        self.proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.proto)
        self.vocabulary_size = processor.vocab_size()
        self.end_id = processor.eos_id()
        self.id_type = np.min_scalar_type(self.vocabulary_size)
        pieces = processor.id_to_piece(list(range(self.vocabulary_size)))
        self.splits_at_markers = _MARKER in pieces and not any(
            _MARKER in piece.lstrip(_MARKER) for piece in pieces
        )

    def encode(
        self,
        docs_df: DataFrame,
        add_end: bool = True,
        and_decode: bool = False,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Tokenise each row, returning doc_id, text_hash and the same ``ids`` as the sentencepiece library.

        With ``and_decode``, the same tasks also add the ``decoded`` column (see ``decode``). Null text is treated
        as empty, so it produces at most the EOS id. Other columns are ignored.
        """
        if add_end and self.end_id < 0:
            raise ValueError("the model has no end id")
        blocks = Blocks.of(docs_df, block_bytes)
        n_buckets = math.ceil(blocks.n_blocks / BLOCKS_PER_SALT) * _BUCKETS_PER_SALT

        def join_token_ids(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
            processor = SentencePieceProcessor(model_proto=self.proto)
            chunks = _Chunks.of(rows["text"], processor, self.splits_at_markers)
            lookup_table = to_list_array(
                *_decode_messages(responses.sort_by("bucket"), self.id_type)
            )
            ids = list(
                chunks.ids_of_texts(lookup_table, self.end_id if add_end else None)
            )
            rows = rows.drop_columns("text").append_column("ids", ids)
            return (
                rows.append_column(
                    "decoded", [_decode_token_ids(batch, processor) for batch in ids]
                )
                if and_decode
                else rows
            )

        grouped_requests = group_by_bucket(
            blocks.apply(self._ask, _MESSAGE), "bucket", n_buckets
        )
        responses_df = grouped_requests.applyInArrow(
            lambda asked: self._answer(asked), _MESSAGE
        )
        schema = (
            "doc_id long, text_hash long, ids array<int>"
            + ", decoded string" * and_decode
        )
        return blocks.apply_with(
            group_by_bucket(responses_df, "block", blocks.n_blocks),
            join_token_ids,
            schema,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column; null ids decode to an empty string. Other columns pass through."""

        def make_decoder():
            processor = SentencePieceProcessor(model_proto=self.proto)
            return lambda ids: [_decode_token_ids(ids, processor)]

        return annotate(encoded_df, F.col("ids"), "decoded string", make_decoder)

    def _ask(self, block: int, rows: pa.Table) -> pa.Table:
        chunks = _Chunks.of(
            rows["text"],
            SentencePieceProcessor(model_proto=self.proto),
            self.splits_at_markers,
        )
        bounds = run_offsets(chunks.buckets)
        buckets = (
            block // BLOCKS_PER_SALT * _BUCKETS_PER_SALT + chunks.buckets[bounds[:-1]]
        )
        return _encode_messages(
            np.full(len(buckets), block),
            buckets,
            bounds,
            *_get_binary_buffers(chunks.distinct)
        )

    def _answer(self, asked: pa.Table) -> pa.Table:
        offsets, data = _decode_messages(asked, np.uint8)
        chunks = to_binary_array(data, offsets).dictionary_encode()
        processor = SentencePieceProcessor(model_proto=self.proto + _NO_NORMALISATION)
        id_list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        lookup_table = pa.concat_arrays(
            pa.array(
                processor.encode(
                    to_utf8_bytes(chunks.dictionary[batch_slice]), num_threads=1
                ),
                id_list_type,
            )
            for batch_slice in iter_batch_slices(chunks.dictionary, 1 << 16)
        )
        bounds = lengths_to_offsets(asked["n_chunks"].to_numpy())
        return _encode_messages(
            asked["block"],
            asked["bucket"],
            bounds,
            *from_list_array(lookup_table.take(chunks.indices))
        )


class _Chunks(NamedTuple):
    """A block's distinct chunks sorted by bucket, with chunk offsets and dictionary codes for each slice of texts."""

    distinct: pa.Array
    buckets: np.ndarray
    slices: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, texts, processor: SentencePieceProcessor, split_at_markers: bool
    ) -> "_Chunks":
        offsets, chunks = zip(
            *(
                _split_into_chunks(texts[batch_slice], processor, split_at_markers)
                for batch_slice in iter_batch_slices(texts)
            )
        )
        dict_arrays = pa.chunked_array(chunks).unify_dictionaries().chunks
        bounds, data = _get_binary_buffers(dict_arrays[0].dictionary)
        buckets = hash_to_bucket(
            hash_byte_ranges(data.tobytes() + bytes(8), bounds[:-1], np.diff(bounds)),
            _BUCKETS_PER_SALT,
        )
        # Sorting improves compression of both the chunks and their token ids.
        sort_keys = pa.record_batch(
            {"bucket": buckets, "chunk": dict_arrays[0].dictionary}
        )
        order = pc.sort_indices(
            sort_keys, [("bucket", "ascending"), ("chunk", "ascending")]
        ).to_numpy()
        codes = np.empty(len(order), np.int32)
        codes[order] = np.arange(len(order))
        slices = [
            (chunk_offsets, codes[batch.indices.to_numpy()])
            for chunk_offsets, batch in zip(offsets, dict_arrays, strict=True)
        ]
        return cls(dict_arrays[0].dictionary.take(order), buckets[order], slices)

    def ids_of_texts(
        self, table: pa.ListArray, eos_id: int | None
    ) -> Iterator[pa.ListArray]:
        """Yield the token ids for each slice of texts, given a lookup ``table`` of ids per distinct chunk."""
        for chunk_offsets, codes in self.slices:
            offsets, ids = from_list_array(table.take(codes))
            offsets = offsets[chunk_offsets]
            if eos_id is not None:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            yield to_list_array(offsets, ids.astype(np.int32))


def _split_into_chunks(
    texts, processor: SentencePieceProcessor, split_at_markers: bool
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Normalise and split texts, returning per-text chunk offsets and the dictionary-encoded chunks."""
    normalized = [
        processor.normalize(text) if text else b"" for text in to_utf8_bytes(texts)
    ]
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    data = np.frombuffer(b"".join(normalized), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if split_at_markers:
        first_byte, second_byte, third_byte = _MARKER.encode()
        is_marker = (
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_marker[3:] &= ~is_marker[:-3]
        is_boundary[: len(is_marker)] |= is_marker
    boundaries = np.flatnonzero(is_boundary)
    return (
        np.searchsorted(boundaries, text_offsets),
        to_binary_array(data, boundaries).dictionary_encode(),
    )


def _decode_token_ids(
    id_lists: pa.Array, processor: SentencePieceProcessor
) -> pa.Array:
    offsets, ids = from_list_array(id_lists)
    return pa.array(
        [
            processor.decode(tokens.tolist()) if len(tokens) else ""
            for tokens in np.split(ids, offsets[1:-1])
        ]
    )


def _get_binary_buffers(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a binary array, which must not be sliced."""
    offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
    return offsets, np.frombuffer(chunks.buffers()[2], np.uint8, offsets[-1])


def _encode_messages(
    blocks, buckets, bounds: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Split a ragged array at ``bounds`` into one compressed message per (block, bucket) pair."""
    offset_slices = [
        offsets[start : stop + 1] for start, stop in itertools.pairwise(bounds)
    ]
    compress = zstandard.ZstdCompressor(level=6).compress
    return pa.table(
        {
            "block": np.asarray(blocks, np.int32),
            "bucket": np.asarray(buckets, np.int32),
            "n_chunks": np.diff(bounds),
            "lengths": pa.array(
                [
                    compress_array(np.diff(msg_offsets).astype(np.int32))
                    for msg_offsets in offset_slices
                ],
                pa.binary(),
            ),
            "contents": pa.array(
                [
                    compress(values[msg_offsets[0] : msg_offsets[-1]])
                    for msg_offsets in offset_slices
                ],
                pa.binary(),
            ),
        }
    )


def _decode_messages(messages: pa.Table, kind) -> tuple[np.ndarray, np.ndarray]:
    """Decompress and concatenate the messages' ragged arrays, returning offsets and values of dtype ``kind``."""
    lengths = b"".join(
        decompress_array(payload, np.int32)
        for payload in to_utf8_bytes(messages["lengths"])
    )
    values = b"".join(map(zstandard.decompress, to_utf8_bytes(messages["contents"])))
    return lengths_to_offsets(np.frombuffer(lengths, np.int32)), np.frombuffer(
        values, kind
    )
