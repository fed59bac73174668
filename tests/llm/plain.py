"""Brute-force reference implementations of corpus operators, written from their definitions."""

import re
from collections import defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tillwise.llm.vocabularies import vocabulary_path


def duplicate_groups(texts: dict[int, str], size: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", text.encode().lower())
        starts = range(max(len(words) - size + 1, min(len(words), 1)))
        shingles[doc_id] = {b" ".join(words[start : start + size]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(
        sorted(filter(shingles.get, shingles), key=lambda k: len(shingles[k])), 2
    ):
        if (
            100 * len(shingles[left]) >= percent * len(shingles[right])
            and right not in groups[left]
        ):
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= percent * (
                len(shingles[left]) + len(shingles[right]) - overlap
            ):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    ]


def assert_valid_packing(
    pieces: list[dict], texts: dict[int, str]
) -> dict[int, list[dict]]:
    """Assert that every token is in exactly one piece and that windows have no gaps.

    Return the pieces grouped by window.
    """
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces_by_doc = defaultdict(list)
    windows = defaultdict(list)
    for piece in pieces:
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids) and piece["length"] > 0
        assert piece["ids_crc32"] == crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        pieces_by_doc[piece["doc_id"]].append(piece)
        windows[piece["sequence_id"]].append(piece)

    def get_contiguous_length(group: list[dict], position_col: str) -> int:
        starts, lengths = zip(
            *sorted((piece[position_col], piece["length"]) for piece in group)
        )
        assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
        return sum(lengths)

    assert {
        doc_id: get_contiguous_length(doc_pieces, "start")
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == {doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()}
    assert all(
        get_contiguous_length(window, "offset") <= window[0]["context"]
        for window in windows.values()
    )
    return windows
