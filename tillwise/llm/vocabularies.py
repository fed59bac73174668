"""Load saved ``tokenizer.json`` files and encode text as token ids."""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.words import WordCache, Words, find_pre_token_starts

_WORDS_PER_CALL = 200
# Words that start with whitespace and a visible character encode identically when concatenated.
_BATCHABLE_WORD_PATTERN = re.compile(rb"\s[A-Za-z\xc3-\xdf][A-Za-z\x80-\xff]*")
_SEPARATOR = b" ~"
# Tokenizer step configurations that never operate across a word boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_MAPPINGS = [{"type": "ByteLevel", "add_prefix_space": False}]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SavedTokenizer:
    """A ``tokenizer.json`` file, loaded on the driver and small enough to broadcast."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.has_plain_added_tokens = not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        self._by_word = self.has_plain_added_tokens and _supports_per_word_encoding(
            config
        )
        self._cache = WordCache(pa.binary())

    @cached_property
    def library(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def words(self, texts: pa.Array) -> Words:
        """Split texts where tokenization is unaffected; unsupported tokenizers get whole texts."""
        if not self._by_word:
            return Words.cut(texts, lambda data: np.zeros(len(data), dtype=bool))
        reserved_chars = [
            token[0] + re.sub("[A-Za-z0-9]", "", token)
            for token in self.special_strings
        ]
        return Words.cut(
            texts,
            lambda data: find_pre_token_starts(data, "".join(reserved_chars).encode()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts as token ids, without adding BOS or EOS tokens."""
        words = self.words(texts)
        return words.joined(self._cache.get(words.distinct, self._encode_words))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids, batching words to amortize per-call overhead."""
        batchable = (
            [word for word in words if _BATCHABLE_WORD_PATTERN.fullmatch(word)]
            if self._by_word
            else []
        )
        separator_ids = self._ids(_SEPARATOR)
        ids_by_word = {}
        for start in range(0, len(batchable), _WORDS_PER_CALL):
            batch = batchable[start : start + _WORDS_PER_CALL]
            # Extra parts mean a word's ids contain the separator's; fall back to one call per word.
            if len(
                parts := self._ids(_SEPARATOR.join(batch)).split(separator_ids)
            ) == len(batch):
                ids_by_word.update(zip(batch, parts))
        return [
            ids_by_word[word] if word in ids_by_word else self._ids(word)
            for word in words
        ]

    def _ids(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        [encoding] = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return array("i", encoding.ids).tobytes()


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    def all_match(steps: list[dict], patterns: list[dict]) -> bool:
        return all(
            any(pattern.items() <= step.items() for pattern in patterns)
            for step in steps
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    # Whitespace runs may be split, so collapsing them is only safe if whitespace is later dropped.
    keeps_whitespace = all_match(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS[:1])
    return (
        bool(pre_tokenizers)
        and all_match(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and all_match(pre_tokenizers[1:], _BYTE_MAPPINGS)
        and all_match(
            normalizers,
            _LOCAL_NORMALIZERS[:2] if keeps_whitespace else _LOCAL_NORMALIZERS,
        )
    )
