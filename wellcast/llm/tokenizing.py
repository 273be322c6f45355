"""Tokenizers for Spark tasks. The vocabulary file is read once and broadcast to executors."""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Callable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wellcast.llm.arrays import lengths_to_offsets, ranges

MAX_VOCABULARY_BYTES = 2**27

# Pre-tokenization pattern applied before byte-level BPE merges.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Tokenizer pipeline steps that process each whitespace-delimited word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Latin-1 letters with a simple lowercase mapping, and punctuation that never merges with them.
_LETTERS = "".join(
    regex.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
)
_CLOSING_MARKS = '!"#$%&()*+,-./:;=?@[]{}'

# Limit each worker's word cache to tens of megabytes.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A broadcast tokenizer loaded from a Hugging Face ``.json`` or ``.tiktoken`` BPE rank file.

    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary.")
        self._has_ranks = path.endswith(".tiktoken")
        # Workers cache broadcast values across tasks, so the encoder stored here is reused too.
        self._shared = spark.sparkContext.broadcast(
            {"source": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Nulls produce no tokens."""
        return self._encoder().encode(texts.fill_null(""))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens may share a code point."""
        return self._encoder().spans(text)

    def _encoder(self) -> _RankEncoder | _PipelineEncoder:
        state = self._shared.value
        if "encoder" not in state:
            encoder_cls = _RankEncoder if self._has_ranks else _PipelineEncoder
            state["encoder"] = encoder_cls(state["source"])
        return state["encoder"]


class _RankEncoder:
    def __init__(self, source: str):
        lines = map(str.split, source.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting, self._merging = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (BYTE_LEVEL_PATTERN, r"(?s).+")
        )
        # Per token: how many code points start in it, and whether it begins with a continuation byte.
        self._n_started, self._continues = np.zeros(
            (2, max(ranks.values()) + 1), np.int64
        )
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._n_started[rank] = len(token) - sum(is_continuation)
            self._continues[rank] = any(is_continuation[:1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_each(texts, self._ids)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(text)
        code_point_counts = self._n_started[ids]
        ends = code_point_counts.cumsum()
        return ends - code_point_counts - self._continues[ids], ends

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The built-in pre-tokenizer overflows its stack on a million consecutive spaces.
            pieces = map(
                self._merging.encode_ordinary, regex.findall(BYTE_LEVEL_PATTERN, text)
            )
            return np.array([token for piece in pieces for token in piece], np.uint32)


class _PipelineEncoder:
    def __init__(self, source: str):
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(source)
        self._word_by_word = _supports_per_word_encoding(config)
        self._ignores_form = _ignores_case_and_closing_marks(config)
        self._spelling = _spelling(self._tokenizer) if self._ignores_form else {}
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, deduplicating words first when that cannot change the token IDs."""
        if not self._word_by_word:
            return _encode_each(texts, lambda text: self._encoding(text).ids)
        return _encode_by_word(
            texts, self._encode_forms if self._ignores_form else self._recall
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(self._encoding(text).offsets, np.int64).reshape(-1, 2).T)

    def _encoding(self, text: str | list[str]):
        is_pretokenized = isinstance(text, list)
        return self._tokenizer.encode(
            text, is_pretokenized=is_pretokenized, add_special_tokens=False
        )

    def _encode_forms(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``Word,`` as ``word ,`` so case and punctuation variants share a cache entry."""
        stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        combined_lengths = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
        can_normalize = pc.equal(combined_lengths, pc.binary_length(words))
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(stems), suffixes, pa.scalar(" ", words.type)
        )
        return _encode_by_word(
            pc.if_else(can_normalize, normalized, words), self._recall
        )

    def _recall(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up cached words and encode the misses. Arrow arrays use a fifth of a dict's memory."""
        words = distinct_words.cast(pa.large_string())
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(new_ids, pa.large_binary())
        packed_ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        packed_ids = packed_ids.take(np.argsort(np.r_[hit_indices, miss_indices]))

        if free_slots := _MAX_CACHED_WORDS - len(self._known_words):
            is_cacheable = pc.less_equal(
                pc.utf8_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._known_words, self._known_ids = (
                pa.concat_arrays([cached, new.filter(is_cacheable)[:free_slots]])
                for cached, new in [
                    (self._known_words, new_words),
                    (self._known_ids, new_ids),
                ]
            )
        offsets = lengths_to_offsets(pc.binary_length(packed_ids).to_numpy()) // 4
        return np.frombuffer(packed_ids.buffers()[2], np.uint32, offsets[-1]), offsets

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return packed IDs per word. For plain lowercase words, preprocessing only remaps letters."""
        tokenize = self._tokenizer.model.tokenize
        packed_ids = [None] * len(words)
        has_only_mapped_chars = frozenset(map(chr, self._spelling)).issuperset
        for i, word in enumerate(words):
            if word and has_only_mapped_chars(word):
                tokens = tokenize(word.translate(self._spelling))
                packed_ids[i] = array("I", [token.id for token in tokens]).tobytes()
        for indices in batched(
            [i for i, ids in enumerate(packed_ids) if ids is None], 512
        ):
            encoding = self._encoding([words[i] for i in indices])
            ids = array("I", encoding.ids).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(indices) + 1)
            )
            for i, (start, stop) in zip(indices, pairwise(byte_offsets.tolist())):
                packed_ids[i] = ids[start:stop]
        return packed_ids


def _get_pipeline_steps(config: dict, name: str, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if (step := config.get(name)) else []


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether encoding whitespace-delimited words separately is known to give the same IDs."""
    first_step, *remaining_steps = _get_pipeline_steps(
        config, "pre_tokenizer", "pretokenizers"
    ) or [None]
    return (
        first_step in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORD_NORMALIZERS
            for step in _get_pipeline_steps(config, "normalizer", "normalizers")
        )
        and not any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _ignores_case_and_closing_marks(config: dict) -> bool:
    """Check whether a per-word tokenizer also lowercases text and splits off punctuation."""
    pre_tokenizers = _get_pipeline_steps(config, "pre_tokenizer", "pretokenizers")
    plain_chars = _LETTERS + _CLOSING_MARKS
    normalizers = _get_pipeline_steps(config, "normalizer", "normalizers")
    return (
        {"type": "Lowercase"} in normalizers
        # NFD splits off combining accents, which may then merge with the following punctuation.
        and {"type": "NFD"} not in normalizers
        and {"type": "WhitespaceSplit"} not in pre_tokenizers
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(token["content"].strip(plain_chars) for token in config["added_tokens"])
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each lowercase Latin-1 letter unchanged by normalization to its pre-tokenized form."""
    return {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LETTERS
        if tokenizer.normalizer.normalize_str(letter) == letter
    }


def _encode_by_word(texts: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and per-text offsets, calling ``encode`` on the distinct words only."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    (ids, offsets), word_indices = (
        encode(dict_encoded.dictionary),
        dict_encoded.indices.to_numpy(),
    )
    token_counts = np.diff(offsets)[word_indices]
    word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    return (
        ids[ranges(offsets[word_indices], token_counts)],
        lengths_to_offsets(token_counts)[word_offsets],
    )


def _encode_each(texts: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
    id_arrays = [np.asarray(encode(text), np.uint32) for text in texts.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint32), *id_arrays]), lengths_to_offsets(
        list(map(len, id_arrays))
    )
