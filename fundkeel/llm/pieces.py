"""Encoding and decoding with a SentencePiece BPE model, with deterministic BPE-dropout.

With dropout (Provilkov et al., "BPE-Dropout", 2020), each candidate merge may be skipped, so the same word can be
segmented in different ways. The decision is based on a hash of the seed, document, position and piece. Task retries
therefore produce the same token ids, while a different seed produces a new segmentation for another epoch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundkeel.functions import comma_list
from fundkeel.llm.arrays import (
    bounded_slices,
    mix,
    lengths_to_offsets,
    uniform,
    expand_runs,
)
from fundkeel.llm.batches import as_bytes, iter_text_groups, limit_arrow_batch_size
from fundkeel.llm.merges import REMOVED_SYMBOL, MergeRules, PairIndex

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Encodes differently if the model normalizes text, trims whitespace, lacks byte fallback or is not BPE.
_PROBE_TEXT = "  Unbelievably, ＴＯＫＥＮＳ\tof the ﬁnest  thereabouts\x7f\U000e0041 sometimesrunthemselvestogether "

_UNICODE_SIZE = 0x110000
_GROUP_BYTES = 1 << 17


class PieceModel:
    """Vocabulary and merge rules from a SentencePiece ``.model`` file with byte fallback and no normalization.

    Without dropout, token ids match SentencePiece's except for a literal U+2581, which it would turn into a space.
    That character is encoded as bytes here so that it round-trips.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            processor.id_to_piece(token_id).replace(SPACE_MARKER, " "): token_id
            for token_id in range(len(processor))
            if not any(is_special(token_id) for is_special in special_checks)
        }
        scores = sorted(
            {processor.get_score(token_id) for token_id in vocab.values()}, reverse=True
        )
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._rules = MergeRules(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (
                    ranks[processor.get_score(token_id)],
                    token_id,
                )
                for piece, token_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        self._joinable = PairIndex(
            sorted(
                {(ord(a), ord(b)) for piece in vocab for a, b in zip(piece, piece[1:])}
            )
        )
        self._unknown = processor.unk_id()
        char_ids = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        self._letter_ids = np.full(_UNICODE_SIZE, self._unknown, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        id_to_bytes = {token_id: piece.encode() for piece, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(processor))],
            pa.large_binary(),
        )

        if self.encode([_PROBE_TEXT.encode()], np.zeros(1, np.int64))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a merge-type model with byte fallback that leaves texts as they are"
            )

    def encode(
        self, texts: list[bytes], keys: np.ndarray, dropout: float = 0.0
    ) -> pa.ListArray:
        """Encode each text as token ids, using its 64-bit key as the dropout seed."""
        prefixed_texts = [
            " " + text.decode(errors="replace") if text else "" for text in texts
        ]
        text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        ).astype(np.int64)

        # No merge can span two characters that are never adjacent in any piece, so split into words there.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._joinable.find(code_points[:-1], code_points[1:])
            == self._joinable.absent
        )
        is_boundary[text_offsets] = True
        text_indices, char_positions = expand_runs(np.diff(text_offsets))
        position_seeds = keys.take(text_indices) + (char_positions << 32)

        def should_skip_merge(
            positions: np.ndarray, piece_ids: np.ndarray
        ) -> np.ndarray:
            return uniform(mix(position_seeds.take(positions) + piece_ids)) < dropout

        word_lengths = np.diff(np.flatnonzero(is_boundary))
        tokens = self._rules.merged(
            self._letter_ids.take(code_points),
            word_lengths,
            should_skip_merge if dropout else None,
        )
        return self._with_byte_fallback(tokens, code_points, text_offsets)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes, skipping null, control and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        _, piece_offsets, data = self._spellings.take(
            np.where(is_known, flat_ids, self._unknown)
        ).buffers()
        offsets = np.frombuffer(piece_offsets, np.int64)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            data[start:stop].to_pybytes().removeprefix(b" ")
            for start, stop in zip(offsets, offsets[1:])
        ]

    def _with_byte_fallback(
        self, tokens: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        positions = np.flatnonzero(tokens != REMOVED_SYMBOL)
        ids = tokens.take(positions)
        unknown_indices = np.flatnonzero(ids == self._unknown)
        unknown_code_points = code_points[positions[unknown_indices]].astype("<u4")
        widths = np.ones(len(ids), np.int64)
        widths[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(ids.astype(np.int32), widths)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(positions, text_offsets)], ids
        )


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each full text, returning ``keys``, token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    The integer ``keys`` columns seed the dropout, so rows with the same keys (including nulls) and text get the same
    ids. Null and empty texts produce no ids. Only invalid UTF-8 is lossy, as it is replaced with U+FFFD. Columns other
    than the keys and ``text`` are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be from 0 to 1")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_groups(batch["text"], _GROUP_BYTES):
                ids = model.encode(
                    texts, batch["dropout_seed"][rows].to_numpy(), dropout
                )
                lossless = [
                    decoded == text for decoded, text in zip(model.decode(ids), texts)
                ]
                columns = [
                    *(batch[name][rows] for name in keys),
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    lossless,
                ]
                yield pa.record_batch(
                    columns, names=[*keys, "ids", "n_tokens", "lossless"]
                )

    limit_arrow_batch_size(documents.sparkSession)
    keyed_texts = documents.select(
        *(F.col(name).cast("long").alias(name) for name in keys),
        as_bytes("text").alias("text"),
    )
    schema = comma_list(
        [
            *(f"{name} long" for name in keys),
            "ids array<int>",
            "n_tokens long",
            "lossless boolean",
        ]
    )
    return keyed_texts.withColumn(
        "dropout_seed", F.xxhash64(F.lit(seed), *keys)
    ).mapInArrow(encode, schema)


def decode_token_ids(model: PieceModel, ids: str | Column = "ids") -> Column:
    """Decode a column of token ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = bounded_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _GROUP_BYTES
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for rows in slices
                for text in model.decode(id_lists[rows])
            ],
            "str",
        )

    return decode(ids)
