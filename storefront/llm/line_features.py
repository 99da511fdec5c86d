"""Language-agnostic surface features for each line of a text."""

import string
from operator import eq
from typing import NamedTuple

import numpy as np

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_marks": b".,;:'\"()-?",
    "non_ascii": bytes(range(128, 256)),
    "symbols": bytes(range(128)),
}
# Each byte maps to the first class that contains it.
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)

FEATURES = (
    *(f"share_of_{byte_class}" for byte_class in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "share_of_words_seen_before",
    "share_of_words_said_twice",
    "ends_a_sentence",
    "repeats_an_earlier_line",
)


class LineFeatures(NamedTuple):
    """Features and metadata for the non-blank lines of a batch of texts, in order."""

    features: np.ndarray
    text: np.ndarray
    number: np.ndarray
    length: np.ndarray


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Return each non-blank line's ``FEATURES``, text index, 0-based number and byte length."""
    lines, line_stats = [], []
    for text_idx, text in enumerate(texts):
        seen = set()
        for line_idx, line in enumerate(map(bytes.strip, text.split(b"\n"))):
            if words := line.split():
                dup_counts = len(words) - len(set(words)), sum(
                    map(eq, words, words[1:])
                )
                flags = line.endswith((b".", b"?", b"!")), line in seen
                line_stats.append(
                    (text_idx, line_idx, len(line), len(words), *dup_counts, *flags)
                )
                lines.append(line)
                seen.add(line)
    columns = np.array(line_stats, np.int64).reshape(-1, 8).T
    (
        text_idx,
        line_idx,
        length,
        words,
        dup_words,
        adjacent_dups,
        ends_sentence,
        is_dup_line,
    ) = columns

    class_ids = np.frombuffer(b"".join(lines).translate(_BYTE_TO_CLASS), np.uint8)
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_BYTE_CLASSES), length) + class_ids
    )
    class_counts = np.bincount(flat_indices, minlength=len(lines) * len(_BYTE_CLASSES))
    features = np.column_stack(
        [
            class_counts.reshape(-1, len(_BYTE_CLASSES)) / length[:, None],
            np.log(words),
            np.log((length + 1) / words),
            dup_words / words,
            adjacent_dups / words,
            ends_sentence,
            is_dup_line,
        ]
    )
    return LineFeatures(features.astype(np.float32), text_idx, line_idx, length)


def add_context_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At text boundaries, a line's own features replace those of the missing neighbour.
    """
    idx = np.arange(len(features))
    prev_idx = idx - ~is_start
    next_idx = idx + ~np.roll(is_start, -1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(idx))]
    )
