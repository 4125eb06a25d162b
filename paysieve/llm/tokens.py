"""Documents as pieces of token ids that each fit one training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from paysieve.llm.arrays import (
    ddl_to_arrow_schema,
    iter_slices_by_bytes,
    from_blobs,
    rows_to_table,
    to_blobs,
)
from paysieve.llm.documents import text_or_empty
from paysieve.llm.vocabularies import read_vocabulary

TOKEN_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 8 << 20
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 128
_SPACING_PROBE = " One  two,\tthree's\r\n4 5\x0b(six)\x0c. "


class _Encoder:
    """Turns texts into packed ids. If the tokenizer drops white space, each distinct word is encoded once."""

    def __init__(self, definition: str):
        # A task has one core, so the library's thread pool would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.separating = Tokenizer.from_str(definition)
        for tokenizer in (self.tokenizer, self.separating):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # With a line break as a token of its own, one call encodes many words and shows where each ends.
        self.separating.add_tokens([AddedToken("\n", normalized=False)])
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

        added = self.tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_SPACING_PROBE])
        spans_words = any(token.content.split() != [token.content] for token in added)
        self.drops_spaces = not spans_words and self._by_word(probe) == self._whole(
            probe
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self._by_word(texts) if self.drops_spaces else self._whole(texts)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        return [
            _encode_text(self.tokenizer, text).tobytes() for text in texts.to_pylist()
        ]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        # Words are kept in order of first sight, so those that stay include the frequent ones.
        known_words = self.known_words[:_WORD_CACHE_SIZE]
        known_ids = self.known_ids[:_WORD_CACHE_SIZE]
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = pa.concat_arrays([known_words, split.flatten()]).dictionary_encode()
        self.known_words = coded.dictionary
        self.known_ids = pa.concat_arrays(
            [known_ids, self._encode_words(coded.dictionary[len(known_words) :])]
        )
        ids, word_offsets = from_blobs(
            self.known_ids.take(coded.indices[len(known_words) :]), TOKEN_DTYPE
        )
        return to_blobs(ids, word_offsets[split.offsets.to_numpy()]).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lines = (
            "\n".join([*batch, ""])
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_DTYPE),
                *(_encode_text(self.separating, each) for each in lines),
            ]
        )
        is_break = ids == self.separating.token_to_id("\n")
        return to_blobs(
            ids[~is_break], np.append(0, is_break.nonzero()[0] - np.arange(len(words)))
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each whole text, append ``end_id``, and cut what is longer than ``max_tokens`` into pieces of that size.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is the end id alone. Every row is a document of its own,
    whether its id is null or repeated. ``tokenizer_path`` is a JSON file of the ``tokenizers`` package.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path).decode()
    )
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)
    ending = np.array(end_id, TOKEN_DTYPE).tobytes()
    width = TOKEN_DTYPE.itemsize

    def cut(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece, start in enumerate(range(0, len(ids) // width, max_tokens)):
            part = ids[start * width : (start + max_tokens) * width]
            yield doc_id, piece, start, len(part) // width, part

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(definition.value)
            for part in iter_slices_by_bytes(batch["text"], _SLICE_BYTES):
                encoded = zip(
                    batch["doc_id"][part].to_pylist(),
                    encoder.encode(batch["text"][part]),
                )
                pieces = [
                    piece
                    for doc_id, ids in encoded
                    for piece in cut(doc_id, ids + ending)
                ]
                yield from rows_to_table(pieces, schema).to_batches()

    texts = documents.select(
        col(id_col).cast("long"), make_valid_utf8(text_or_empty(text_col))
    ).toDF("doc_id", "text")
    return texts.mapInArrow(tokenize, _PIECES_SCHEMA)
