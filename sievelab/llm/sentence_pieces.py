"""Encode texts to SentencePiece token IDs and decode them back.

The model file provides the vocabulary and normalisation rules. Normalised texts are split into words at positions that
no piece can span, and each distinct word is segmented once by a batched Viterbi search.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sievelab.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    iter_batch_slices,
    to_binary,
    to_list,
    to_struct,
)
from sievelab.llm.tasks import cache_per_worker, sanitize_text, with_computed_columns
from sievelab.llm.viterbi import Segmenter, batch_by_length
from sievelab.llm.words import WordCache

SPACE_MARK = "▁"

_MAX_BYTES_PER_BATCH = 2**21


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by probing for n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


class PieceEncoder:
    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        is_byte = processor.is_byte(ids)
        is_reserved = np.any(
            [
                is_byte,
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ],
            0,
        )
        self._pieces = {
            piece_id: pieces[piece_id]
            for piece_id in np.flatnonzero(~is_reserved).tolist()
        }
        self._byte_ids = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in np.flatnonzero(is_byte).tolist()
        }
        self._unknown = processor.unk_id()
        self._segmenter = Segmenter(
            self._pieces, processor.get_score(ids), self._unknown, _is_bpe(processor)
        )
        self._cache = WordCache(self._segmented, np.uint32, np.int32, capacity=2**25)

    def _spelled_out(self, ids: np.ndarray, last_code_points: np.ndarray) -> bytes:
        """Apply byte fallback to a word's IDs, replacing each unknown character with its UTF-8 byte pieces."""
        expanded_ids = [
            (
                [self._byte_ids[byte] for byte in chr(code_point).encode()]
                if piece_id == self._unknown
                else [piece_id]
            )
            for piece_id, code_point in zip(
                ids.tolist(), last_code_points.tolist(), strict=True
            )
        ]
        return np.concatenate(expanded_ids).astype(np.int32).tobytes()

    def _segmented(self, word_array: pa.Array) -> list[bytes]:
        words = word_array.to_numpy(zero_copy_only=False)
        encoded_words = np.empty(len(word_array), dtype=object)
        for word_indices, code_points in batch_by_length(words):
            ids, bounds, last_code_points = self._segmenter.segment(code_points)
            encoded_words[word_indices] = to_binary(
                ids.astype(np.int32), bounds
            ).to_numpy(zero_copy_only=False)
            if self._byte_ids:
                for row in np.unique(
                    np.searchsorted(
                        bounds, np.flatnonzero(ids == self._unknown), side="right"
                    )
                    - 1
                ):
                    row_slice = slice(bounds[row], bounds[row + 1])
                    encoded_words[word_indices[row]] = self._spelled_out(
                        ids[row_slice], last_code_points[row_slice]
                    )
        return encoded_words.tolist()

    def encode(self, texts: list[str]) -> pa.ListArray:
        code_points, bounds = from_binary(
            (self._processor.normalize(text).encode("utf-32-le") for text in texts),
            np.uint32,
        )
        word_boundaries = np.zeros(len(code_points) + 1, dtype=bool)
        word_boundaries[1:-1] = self._segmenter.separable(code_points)
        word_boundaries[bounds] = True
        word_boundaries = np.flatnonzero(word_boundaries)
        ids, bounds = self._cache.ids(
            to_binary(code_points, word_boundaries),
            np.searchsorted(word_boundaries, bounds),
        )
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
            keep_mask = np.ones(len(ids) + 1, dtype=bool)
            keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
            keep_mask[bounds] = True
            ids = ids[keep_mask[:-1]]
            bounds = sizes_to_bounds(keep_mask)[bounds]
        return to_list(ids, bounds)

    def check(self) -> None:
        """Raise if any piece's text is encoded differently than by SentencePiece, as with user-defined symbols."""
        texts = [piece.replace(SPACE_MARK, " ") for piece in self._pieces.values()]
        if not self.encode(texts).equals(
            pa.array(self._processor.encode(texts), pa.list_(pa.int32()))
        ):
            raise ValueError("Only plain unigram and BPE models are supported.")


class PieceDecoder:
    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte
                else b"" if is_control else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte, is_control in zip(
                pieces, processor.is_byte(ids), processor.is_control(ids)
            )
        ]
        self._unknown = processor.unk_id()
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        has_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._holds_prefix = np.array(
            [has_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        _, offsets, data = self._surfaces.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        bounds = offsets[
            sizes_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_non_empty = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        texts = [
            (
                str(
                    data[start + int(self._holds_prefix[ids[first]]) : end],
                    "utf-8",
                    "replace",
                )
                if end > start
                else ""
            )
            for first, (start, end) in zip(
                first_non_empty.tolist(), pairwise(bounds.tolist()), strict=True
            )
        ]
        return pa.array(texts, pa.string())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Tokenise each text with a unigram or BPE model and add the token `ids`, without BOS or EOS markers.

    Also adds `round_trip`, which is true if decoding the IDs reproduces the text. A null or empty text produces no
    IDs. Rows are encoded independently, without truncation or deduplication, although a very long span with no split
    point is processed unbatched, one character per step. Empty input produces empty output, and existing columns with
    the same names are replaced.
    """
    model_proto = Path(model_file).read_bytes()
    PieceEncoder(model_proto).check()
    get_codec = cache_per_worker(
        docs.sparkSession,
        lambda proto: (PieceEncoder(proto), PieceDecoder(proto)),
        model_proto,
    )

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts.to_pylist())
        return to_struct(ids=ids, round_trip=pc.equal(decoder.decode(ids), texts))

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        batch_slices = iter_batch_slices(
            pc.binary_length(texts).to_numpy() + 1, _MAX_BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [encode_and_verify(texts[batch_slice]) for batch_slice in batch_slices]
        )

    return with_computed_columns(
        docs, encode_batch, "ids array<int>, round_trip boolean", sanitize_text(text)
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: str, ids: str = "ids"
) -> DataFrame:
    """Decode each row's token IDs into a `decoded` text column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Control IDs are skipped, null or out-of-vocabulary IDs decode as
    the unknown piece, and invalid UTF-8 bytes become U+FFFD. The ▁ marker always decodes to a space.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, PieceDecoder, Path(model_file).read_bytes()
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.StructArray:
        return to_struct(decoded=get_decoder().decode(id_lists))

    return with_computed_columns(encoded_df, decode_batch, "decoded string", F.col(ids))
