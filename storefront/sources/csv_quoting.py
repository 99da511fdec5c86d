"""Detect record boundaries in a block of CSV lines. This is the executor side of ``csv_files``.

Starting either outside or inside a quoted field, a line *ends* the record, leaves a field *open* or
*breaks* the quoting. A line that opens a field starts a multiline record only if the next line that
does not leave a field open ends the record. Otherwise it is a malformed single-line record.
"""

import sys
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDS, _OPEN, _BREAKS = range(3)

_OPEN_FIELD = r'"(?:[^"]|"")*'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",][^,]*|)'
_ENDING_LINE = rf"^(?:{_FIELD},)*{_FIELD}\r?\z"
_OPENING_LINE = rf"^(?:{_FIELD},)*{_OPEN_FIELD}\z"


class SplitContext(NamedTuple):
    """State from the rest of the file that is needed to parse a split."""

    starts_inside: bool = False
    closes_later: bool = False
    lacks_line_feed: bool = False


ALL_SPLIT_CONTEXTS = [
    SplitContext(*flags) for flags in product((False, True), repeat=3)
]


class SplitSummary(NamedTuple):
    """A split's record count and quote state, needed to parse the file's other splits."""

    records: int
    ends_inside: bool
    closes_earlier_field: bool


class LineBlock:
    """One or more consecutive lines of a file, as bytes and without their line feeds."""

    def __init__(self, lines: pa.Array):
        self._lines = lines
        self._effects = np.tile(np.int8([[_ENDS], [_OPEN]]), len(lines))
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        quoted_lines = lines.take(quoted_indices)
        for transitions, text in zip(
            self._effects,
            (quoted_lines, pc.binary_replace_slice(quoted_lines, 0, 0, b'"')),
        ):
            ends_record, opens_field = (
                pc.match_substring_regex(text, p) for p in (_ENDING_LINE, _OPENING_LINE)
            )
            transitions[quoted_indices] = np.where(
                ends_record, _ENDS, np.where(opens_field, _OPEN, _BREAKS)
            )

    def outcome(self, context: SplitContext) -> SplitSummary:
        """Summarize the block's record count and quote state for the given context."""
        in_quotes, will_close, _ = self._scan(context)
        return SplitSummary(
            int((~in_quotes[:-1]).sum()), bool(in_quotes[-1]), bool(will_close[0])
        )

    def records(self, context: SplitContext) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each record's text, whether it is malformed, and whether it spans splits."""
        in_quotes, _, from_outside = self._scan(context)
        ends_record = ~in_quotes[1:]
        has_crlf = ends_record & np.asarray(pc.ends_with(self._lines, "\r"))
        has_crlf[-1] &= not context.lacks_line_feed
        lines = pc.if_else(has_crlf, pc.binary_slice(self._lines, 0, -1), self._lines)
        offsets = np.flatnonzero(np.r_[True, ends_record[:-1], True]).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        is_malformed = ~in_quotes[:-1] & ends_record & (from_outside != _ENDS)
        return (
            texts,
            is_malformed[offsets[:-1]],
            in_quotes[offsets[:-1]] | in_quotes[offsets[1:]],
        )

    def _scan(self, context: SplitContext) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the quote state before each line and after the last one.

        Returns whether a field is open at each position, whether an open field would be validly
        closed, and each line's transition when starting outside quotes.

        A line preserves, toggles or resets the quote state. The state at any position is therefore
        the value set by the last reset, inverted once for each toggling line since.
        """
        transitions = self._effects
        if context.lacks_line_feed:
            # A trailing CR without an LF is data, so append another CR to act as the terminator.
            last_line = LineBlock(pa.array([self._lines[-1].as_py() + b"\r"]))
            transitions = np.hstack([transitions[:, :-1], last_line._effects])
        from_outside, from_inside = transitions

        lookahead = np.append(from_inside, _ENDS if context.closes_later else _BREAKS)
        indices = np.flatnonzero(lookahead != _OPEN)
        will_close = np.repeat(
            lookahead[indices] == _ENDS, np.diff(indices, prepend=-1)
        )

        next_if_outside = np.r_[
            context.starts_inside, (from_outside == _OPEN) & will_close[1:]
        ]
        next_if_inside = np.r_[context.starts_inside, from_inside == _OPEN]
        toggle_parity = np.logical_xor.accumulate(next_if_outside & ~next_if_inside)
        indices = np.flatnonzero(next_if_outside == next_if_inside)
        base_state = np.repeat(
            (next_if_inside ^ toggle_parity)[indices],
            np.diff(indices, append=len(toggle_parity)),
        )
        return base_state ^ toggle_parity, will_close, from_outside
