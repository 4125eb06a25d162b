"""SentencePiece segmentation sampling, deterministic per row key, and lossless decoding. Neither needs a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from paysieve.llm.arrays import iter_slices_by_bytes, from_blobs, lengths_to_offsets
from paysieve.llm.lattice import Lattice
from paysieve.llm.vocabularies import read_vocabulary

_SLICE_BYTES = 2 << 20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class PieceModel:
    """The bytes and log-probability of each piece of a SentencePiece model with byte fallback.

    Text is not normalised, and a literal space marker (U+2581) is encoded as bytes, so every text round-trips.
    """

    pieces: list[bytes]
    byte_ids: list[int]
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. Unigram scores are used as is; BPE ranks are converted to log-probabilities by Zipf's law."""
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        ids = range(len(model))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        pieces = [model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in ids]
        for i in ids:
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces[i] = b""
        for byte, i in enumerate(byte_ids):
            pieces[i] = bytes([byte])
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(frequencies / frequencies.sum())
        return cls(pieces, byte_ids, scores)

    def sample(
        self,
        df: DataFrame,
        alpha: float = 0.2,
        seed: int = 0,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``ids``: a segmentation of the whole text, sampled in proportion to its probability raised to ``alpha``.

        Sampling depends only on ``seed``, the row key and the text, so duplicate rows and reruns get the same result.
        Use a different seed for each epoch. Null keys are treated like any other key. Null text yields null, and
        empty text yields an empty array. Any other text is prefixed with a space, as in SentencePiece.
        An existing ``ids`` column is overwritten.
        """
        lattice = Lattice.build(
            self.pieces, self.byte_ids, alpha * self.log_probabilities
        )
        broadcast_lattice = df.sparkSession.sparkContext.broadcast(tuple(lattice))

        @arrow_udf("array<int>")
        def segment(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, seeds in batches:
                for row_slice in iter_slices_by_bytes(texts, _SLICE_BYTES):
                    text, offsets = from_blobs(texts[row_slice], np.uint8)
                    has_text = np.diff(offsets) > 0
                    text = np.insert(text, offsets[:-1][has_text], ord(" "))
                    offsets = offsets + lengths_to_offsets(has_text)
                    ids, offsets = Lattice(*broadcast_lattice.value).sample(
                        text, offsets, seeds[row_slice].to_numpy()
                    )
                    yield pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids, mask=texts[row_slice].is_null()
                    )

        return df.withColumn(
            "ids", segment(col(text_col).cast("string"), xxhash64(lit(seed), key_col))
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode token ids into a ``decoded`` text column, overwriting any existing one. A null array yields null.

        Control ids are skipped. Null ids, out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD.
        """
        broadcast_pieces = df.sparkSession.sparkContext.broadcast(
            pa.array([*self.pieces, _UNKNOWN])
        )
        n_pieces = len(self.pieces)

        def decode_row(ids: pa.Array) -> str:
            piece_indices = np.minimum(
                pc.fill_null(ids, n_pieces).to_numpy().view(np.uint32), n_pieces
            )
            text_bytes, _ = from_blobs(
                broadcast_pieces.value.take(piece_indices), np.uint8
            )
            return text_bytes.tobytes().decode(errors="replace").removeprefix(" ")

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                (decode_row(row.values) if row.is_valid else None for row in id_lists),
                pa.string(),
            )

        return df.withColumn("decoded", decode_batch(col(ids_col).cast("array<int>")))
