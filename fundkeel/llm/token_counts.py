"""Token counting for a byte-level BPE tokenizer, skipping merges for strings known to encode as a single token.

A vocabulary entry does not always encode as itself, because an earlier merge can lead to a different segmentation.
Each entry is therefore encoded once up front, and only those that produce a single token use the fast path.
"""

from __future__ import annotations

import json
import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fundkeel.llm.arrays import bounded_slices, lengths_to_offsets
from fundkeel.llm.batches import BATCH_BYTES, GROUP_BYTES, per_text
from fundkeel.llm.merges import REMOVED_SYMBOL, MergeRules

# UTF-8 lead bytes of all Unicode whitespace characters, plus the other ASCII control characters.
_WHITE_SPACE_LEADS = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenCounter:
    """Counts as the tokenizer in a ``tokenizer.json`` file would, adding no tokens at the start or the end."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._rules = MergeRules(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(merges)
            }
        )
        alphabet = ByteLevel.alphabet()
        self._letter_ids = np.zeros(ord(max(alphabet)) + 1, np.int64)
        self._letter_ids[[ord(char) for char in alphabet]] = [
            vocab[char] for char in alphabet
        ]
        self._pre_tokenizer = tokenizer.pre_tokenizer

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        unsafe_lead_bytes = _WHITE_SPACE_LEADS + bytes(
            token.encode()[0] for token in special_tokens
        )
        self._takes_blank = bytes(byte not in unsafe_lead_bytes for byte in range(256))
        self.whole_tokens = frozenset(
            compress(vocab, self._merged_counts(list(vocab)) == 1)
        )

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, offsets = self._runs(texts)
        dict_encoded = segments.dictionary_encode()
        tokens_per_segment = self._run_counts(dict_encoded.dictionary.to_pylist())
        return np.diff(
            lengths_to_offsets(
                tokens_per_segment.take(dict_encoded.indices.to_numpy())
            )[offsets]
        )

    def _runs(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split before each space guaranteed to start a pre-token, returning the segments and per-text offsets."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        next_byte_is_safe = np.frombuffer(
            data[1:].translate(self._takes_blank).ljust(len(data) + 1, b"\0"), bool
        )
        is_boundary = (
            np.frombuffer(data + b" ", np.uint8) == ord(" ")
        ) & next_byte_is_safe
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return segments, np.searchsorted(boundaries, text_offsets)

    def _run_counts(self, segments: list[bytes]) -> np.ndarray:
        fast_path_counts = []
        pending_pre_tokens = []
        segment_indices = []
        for index, segment in enumerate(segments):
            parts = self._special.split(segment.decode(errors="replace"))
            count = len(parts) - 1
            for part in parts:
                for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part):
                    if pre_token in self.whole_tokens:
                        count += 1
                    else:
                        pending_pre_tokens.append(pre_token)
                        segment_indices.append(index)
            fast_path_counts.append(count)
        counts = np.array(fast_path_counts, np.int64)
        np.add.at(
            counts,
            np.array(segment_indices, np.int64),
            self._merged_counts(pending_pre_tokens),
        )
        return counts

    def _merged_counts(self, pre_tokens: list[str]) -> np.ndarray:
        lengths = np.array([len(pre_token) for pre_token in pre_tokens], np.int64)
        counts = np.zeros_like(lengths)
        for batch_slice in bounded_slices(lengths, GROUP_BYTES):
            code_points = np.frombuffer(
                "".join(pre_tokens[batch_slice]).encode("utf-32-le"), np.uint32
            )
            tokens = self._rules.merged(
                self._letter_ids[code_points], lengths[batch_slice]
            )
            counts[batch_slice] = np.diff(
                lengths_to_offsets(tokens != REMOVED_SYMBOL)[
                    lengths_to_offsets(lengths[batch_slice])
                ]
            )
        return counts


def token_count(counter: TokenCounter, text: str | Column = "text") -> Column:
    """Count tokens without truncation, returning 0 for null or empty text. Each special token counts as one."""
    # Larger batches contain more repeated words, and each distinct word is tokenized only once per batch.
    return per_text(counter.counts, "long", text, 2 * BATCH_BYTES)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "a pre-tokenizer other than the byte-level one": pre_tokenizer.get("type")
        != "ByteLevel",
        "a changed byte-level split": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex"),
        "dropout, word affixes or unmerged words": any(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        "added tokens that hold or absorb blanks": any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if violations := [
        description for description, present in unsupported.items() if present
    ]:
        raise ValueError(
            f"Tokens cannot be counted for a tokenizer with {'; '.join(violations)}"
        )
