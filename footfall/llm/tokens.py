"""Memory-bounded tokenization from a ``tokenizers`` definition, with a fast path where the output is identical."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

STRETCH_CHARS = 4096

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_WORD = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_END = re.compile(r"(?<=\S) |\Z")
# Anything but Latin, Greek, Cyrillic, symbols, kana, common Han, Hangul and emoji, on which all Unicode versions agree.
_UNSAFE_CHARS = re.compile("[^\x00-ԯḀ-⯿　-ヿ一-龥가-힣\U0001f300-\U0001faff]")


class TextEncoder:
    """Encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For a plain byte-level BPE tokenizer, text is encoded in chunks that end on word boundaries. ``tiktoken`` applies
    the same vocabulary four times as fast, so it is used unless a chunk contains a special token, a very long word or a
    character that the two libraries might classify differently. All other tokenizers encode each text in one call.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        return np.concatenate([np.empty(0, np.uint32), *self._encode_stretches(text)])

    def _encode_stretches(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            stop = (
                _WORD_END.search(text, start + STRETCH_CHARS).start()
                if self._shortcut
                else len(text)
            )
            chunk, start = text[start:stop], stop
            fast_path_ok = (
                self._shortcut
                and len(chunk) <= 2 * STRETCH_CHARS
                and not _UNSAFE_CHARS.search(chunk)
            )
            if fast_path_ok and not any(
                token in chunk for token in self._special_tokens
            ):
                yield self._shortcut.encode_to_numpy(chunk, disallowed_special=())
            else:
                yield np.array(
                    self.tokenizer.encode(chunk, add_special_tokens=False).ids,
                    np.uint32,
                )

    @cached_property
    def _special_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _shortcut(self) -> tiktoken.Encoding | None:
        """The equivalent ``tiktoken`` encoding, or None if there is none. ``tiktoken`` merges in token id order."""
        definition = json.loads(self.tokenizer.to_str())
        if not _is_plain_byte_level(definition):
            return None
        vocab = definition["model"]["vocab"]
        merged = list(map("".join, definition["model"]["merges"]))
        byte_map = _bytes_by_character()
        if merged != sorted(set(merged), key=vocab.get) or not all(
            chr(code) in vocab for code in byte_map
        ):
            return None
        ranks = {
            token.translate(byte_map).encode("latin-1"): vocab[token]
            for token in [*map(chr, byte_map), *merged]
        }
        return tiktoken.Encoding(
            "own", pat_str=BYTE_LEVEL_WORD, mergeable_ranks=ranks, special_tokens={}
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or any(map(model.get, unsupported))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added
        )
    )


def _bytes_by_character() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes. Printable bytes keep their value; the rest start at 256."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))
