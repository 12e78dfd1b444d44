"""Tokenize text with the `tokenizers` library, encoding each distinct word only once.

A BPE tokenizer pre-tokenizes text into words and never merges across word boundaries. Texts are
therefore split into fragments at guaranteed boundaries, and only fragments missing from the worker's
cache are passed to the library. This gives the same token ids as encoding each full text, at a
fraction of the cost.
"""

import json
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plantlog.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    python_values,
    slice_batches_by_bytes,
)

SLICE_BYTES = 2 << 20
MAX_CACHED_FRAGMENTS = 300_000
MAX_CACHED_FRAGMENT_LENGTH = 48

# Tokenizer pipeline steps known to respect the boundaries from `_fragment_start_mask`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLITTERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)
_WORDWISE_NORMALIZERS = (
    [],
    [{"type": "NFC"}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
)

# A word of Latin-1 letters, which none of the steps above will split.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}

_SPACE = 1
_VISIBLE = 2
_LETTER = 4
_PUNCTUATION = 8


def _build_byte_classes() -> bytes:
    classes = np.zeros(256, np.uint8)
    classes[ord(" ")] = _SPACE
    # No whitespace character starts with one of these bytes in UTF-8.
    classes[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE
    classes[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= _LETTER
    classes[list(b".,!?;:#$%&*")] |= _PUNCTUATION
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def _fragment_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that start a fragment: a space before a word, or punctuation after one."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (classes[:-1] == _SPACE) & (classes[1:] & _VISIBLE > 0)
    is_start[1:-1] |= (classes[:-1] & _LETTER > 0) & (classes[1:] & _PUNCTUATION > 0)
    return is_start


def splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether encoding fragments separately is known to give the same ids as encoding the full text."""
    config = json.loads(tokenizer.to_str())

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config[component]
            else []
        )

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        has_boundary = (
            " " in content
            or _fragment_start_mask(np.frombuffer(content.encode(), np.uint8)).any()
        )
        return not (
            has_boundary
            or content.isalpha()
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )

    normalizers = get_steps("normalizer", "normalizers")
    splitter = get_steps("pre_tokenizer", "pretokenizers")
    # Collapsing whitespace crosses fragment boundaries, so it is only safe if the pre-tokenizer drops whitespace.
    allowed = (
        _WORDWISE_NORMALIZERS
        if splitter == _WORD_SPLITTERS[1]
        else _WORDWISE_NORMALIZERS[:2]
    )
    return (
        splitter in _WORD_SPLITTERS
        and normalizers in allowed
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _pre_tokenize_word(tokenizer: Tokenizer, word: str) -> str:
    normalized = (
        tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    )
    return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


class DocumentEncoder:
    """Encodes documents on executors, omitting special tokens and appending `end_id` to each document.

    The tokenizer (a few megabytes) is broadcast with an empty fragment cache. Each worker reuses its
    copy of both across tasks, and evicts part of the cache when it is full.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = splits_at_words(tokenizer)
        # Probe with " A" to detect how the tokenizer represents a leading space and whether it lowercases.
        probe = _pre_tokenize_word(tokenizer, " A") if self._by_words else "A"
        self._space = probe[:-1]
        self._lower_case = probe[-1] == "a"
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (doc ids, token count per document, concatenated token ids) for each slice of (doc_id, text) rows."""
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            ids, offsets = self._encode_texts(batch["text"])
            yield batch["doc_id"].to_numpy(), np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], self._end_id
            )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_array(texts)
        is_start = (
            _fragment_start_mask(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        # Texts are concatenated, so a text's last byte can be falsely marked as preceding the next text's first word.
        is_start[text_offsets[1:] - 1] = False
        is_start[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_start)
        fragments = build_binary_array(data, fragment_offsets).dictionary_encode()
        encoded = pa.array(
            self._encode_fragments(python_values(fragments.dictionary)),
            pa.large_binary(),
        )
        id_bytes, id_offsets = flatten_binary_array(encoded.take(fragments.indices))
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(fragment_offsets, text_offsets)] // 4,
        )

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        tokenizer, cache = self._shared.value
        # Frequent words are cached early, so evict the newest entries.
        if len(cache) >= MAX_CACHED_FRAGMENTS:
            for _ in range(MAX_CACHED_FRAGMENTS // 4):
                cache.popitem()
        encoded = list(map(cache.get, fragments))
        apply_bpe = tokenizer.model.tokenize
        byte_map = [_BYTE_TO_UNICODE.get(byte, byte) for byte in range(256)]
        byte_map[ord(" ")] = self._space
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            text = fragments[i].decode(errors="replace")
            # Fast path: plain words only need the BPE merges, which take a quarter of the full encoding time.
            if self._by_words and _PLAIN_WORD.fullmatch(text):
                word = text.lower().encode() if self._lower_case else fragments[i]
                ids = [
                    token.id
                    for token in apply_bpe(word.decode("latin-1").translate(byte_map))
                ]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            encoded[i] = struct.pack(f"<{len(ids)}I", *ids)
            if (
                len(text) <= MAX_CACHED_FRAGMENT_LENGTH
                and len(cache) < MAX_CACHED_FRAGMENTS
            ):
                cache[fragments[i]] = encoded[i]
        return encoded
