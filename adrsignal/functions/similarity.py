"""String similarity of drug names: the matching-blocks ratio.

ratio = 2M / T, where T is the total length of both strings and M the
number of characters in matching blocks found by repeatedly taking the
longest common contiguous block (leftmost on ties) and recursing on both
sides, without junk heuristics.  This is the standard library's
SequenceMatcher with ``autojunk=False``.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def ratio(a: str, b: str) -> float:
    a = a or ""
    b = b or ""
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(T.DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype=float)


def name_ratio(a, b) -> Column:
    """Similarity ratio of two string columns."""
    return _ratio_udf(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


class EncodedNames:
    """Names as one flat array of character codes, each name between two borders (-2)."""

    def __init__(self, names: list[str]):
        self.alphabet: dict[str, int] = {}
        self.lengths = np.array([len(n) for n in names], dtype=np.int64)
        self.flat = np.full(int(self.lengths.sum()) + len(names) + 1, -2, dtype=np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self.flat[_ranges(self.starts, self.lengths)[1]] = [self.alphabet.setdefault(ch, len(self.alphabet)) for n in names for ch in n]

    def encode(self, text: str) -> np.ndarray:
        """Codes of a query; characters no name contains get -1."""
        return np.array([self.alphabet.get(ch, -1) for ch in text], dtype=np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated aranges start..start+count, with the index of each range."""
    owner = np.repeat(np.arange(counts.size), counts)
    within = np.arange(owner.size) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, np.repeat(starts, counts) + within


def _shared_runs(query: np.ndarray, part: np.ndarray, letters: np.ndarray, letter_part: np.ndarray, width: int) -> list:
    """Per run length 1, 2, ...: the runs of that length which names share with their part of the query.

    Each item holds where the runs begin in the names and their numbers, and
    where they begin in the query and their numbers.  Equal runs of one part
    have equal numbers.
    """
    begin = np.flatnonzero((part >= 0) & (query >= 0))
    number, place, shared = part[begin], np.arange(letters.size), letter_part
    numbers = int(letter_part.max()) + 1
    found = []
    while begin.size:
        size = len(found)
        longer = number * width + query[begin + size]
        known = np.zeros(numbers * width, dtype=bool)
        known[longer] = True
        renumbered = np.where(known, np.cumsum(known) - 1, -1)
        number, shared = renumbered[longer], renumbered[shared * width + letters[place + size]]
        keep = np.flatnonzero(shared >= 0)
        place, shared = place[keep], shared[keep]
        if not place.size:
            break
        found.append((place, shared, begin, number))
        numbers = int(number.max()) + 1
        used = np.zeros(numbers, dtype=bool)
        used[shared] = True
        following = np.minimum(begin + size + 1, query.size - 1)
        keep = np.flatnonzero(used[number] & (following > begin + size) & (query[following] >= 0) & (part[following] == part[begin]))
        begin, number = begin[keep], number[keep]
    return found


def matched_chars(query: np.ndarray, names: EncodedNames, rows: np.ndarray,
                  begins: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
    """M of ``ratio`` between a query and the chosen names, all at once.

    ``query`` holds the query's character codes (:meth:`EncodedNames.encode`),
    or those of several queries one behind the other.  ``begins`` and ``ends``
    then tell for each row which part it is compared with.

    Takes the common blocks by falling size.  A gap is a range of the query and
    one of the name that may still match; both are whole at first.  In a gap
    without longer blocks, the block that begins first in the query, and then
    first in the name, is the next one.  Left of it no other of its size can
    match, so the search for this size goes on to the right.
    """
    if query.size == 0 or rows.size == 0:
        return np.zeros(rows.size, dtype=np.int64)
    if begins is None:
        begins, ends = np.zeros(rows.size, dtype=np.int64), np.full(rows.size, query.size)
    parts, row_part = np.unique(begins, return_inverse=True)
    part = np.searchsorted(parts, np.arange(query.size), side="right") - 1
    # The names one behind the other, each with a border behind it that equals no character.
    sizes = names.lengths[rows] + 1
    name, place = _ranges(names.starts[rows], sizes)
    width = len(names.alphabet) + 1
    letters = np.where(names.flat[place] < 0, width - 1, names.flat[place])
    last = np.cumsum(sizes) - 1
    # Where gaps begin and end in the names, and the query's range at these places.
    opens, closes = np.zeros((2, letters.size), dtype=bool)
    query_from, query_to = np.zeros((2, letters.size), dtype=np.int64)
    opens[last - sizes + 1] = closes[last] = True
    query_from[last - sizes + 1], query_to[last] = begins, ends
    total = np.zeros(rows.size, dtype=np.int64)
    runs = _shared_runs(query, part, letters, row_part[name], width)
    span = query.size + 1
    for size in range(len(runs), 0, -1):
        place, shared, at, number = runs[size - 1]
        places = np.append(np.sort(number * span + at), np.iinfo(np.int64).max)
        opening, closing = np.flatnonzero(opens), np.flatnonzero(closes)
        few = place.size < letters.size // 8
        gap = (np.searchsorted(opening, place, side="right") if few else np.cumsum(opens)[place]) - 1
        inside = np.flatnonzero(place + size <= closing[gap])
        place, gap, run = place[inside], gap[inside], shared[inside] * span
        low, high = query_from[opening[gap]], query_to[closing[gap]] - size
        while place.size:
            # Where each run comes next in the query's range.
            following = places[np.searchsorted(places, run + low)] - run
            inside = np.flatnonzero(following <= high)
            if not inside.size:
                break
            place, gap, run, high, following = (x[inside] for x in (place, gap, run, high, following))
            new = np.append(True, gap[1:] != gap[:-1])
            block = np.minimum.reduceat(following * letters.size + place, np.flatnonzero(new))
            in_query, in_name = np.divmod(block, letters.size)
            closes[in_name] = opens[in_name + size] = True
            query_to[in_name], query_from[in_name + size] = in_query, in_query + size
            np.add.at(total, name[in_name], size)
            group = np.cumsum(new) - 1
            behind = np.flatnonzero(place >= (in_name + size)[group])
            low = (in_query + size)[group[behind]]
            place, gap, run, high = place[behind], gap[behind], run[behind], high[behind]
    return total


class CandidateBounds:
    """Exact upper bounds on ``ratio(query, name)`` for every name of a list at once.

    The matching blocks of two strings form a common subsequence, so the
    longest common subsequence (LCS) bounds M from above and 2 * LCS / T
    bounds the ratio.  Candidates whose bound falls below the current k-th
    best can be skipped without losing a better match.

    Names of up to 64 characters get the LCS by the bit-parallel method
    (one 64-bit word per name, all names advanced together per query
    character with NumPy).  Longer names fall back to the looser bound of
    shared characters counted as multisets.  A long query holds nearly every
    short name as a subsequence, so it only gets the count of each name's
    characters that it contains.
    """

    WORD = 64
    LONG_QUERY = 128

    def __init__(self, names: EncodedNames):
        self.lengths = names.lengths
        self.index = names.alphabet
        self.names = names
        width = len(self.index) + 1  # last row: characters no name contains
        n_names = self.lengths.size
        row, at = _ranges(names.starts, self.lengths)
        pos, codes = at - names.starts[row], names.flat[at]
        self.masks = np.zeros((width, n_names), dtype=np.uint64)
        early = pos < self.WORD
        np.bitwise_or.at(self.masks, (codes[early], row[early]),
                         np.left_shift(np.uint64(1), pos[early].astype(np.uint64)))
        self.long_rows = np.flatnonzero(self.lengths > self.WORD)
        self.counts = np.zeros((self.long_rows.size, width), dtype=np.int32)
        if self.long_rows.size:
            slot = np.full(n_names, -1)
            slot[self.long_rows] = np.arange(self.long_rows.size)
            in_long = slot[row] >= 0
            np.add.at(self.counts, (slot[row][in_long], codes[in_long]), 1)
        short_len = np.minimum(self.lengths, self.WORD).astype(np.uint64)
        self.full = np.where(short_len == self.WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                             (np.uint64(1) << short_len) - np.uint64(1))

    def matched_upper(self, query: str) -> np.ndarray:
        """Per name, an upper bound on the matched characters M."""
        absent = self.masks.shape[0] - 1
        if len(query) > self.LONG_QUERY:
            found = np.zeros(absent + 2, dtype=np.int64)  # the last ones: absent characters and borders
            found[[self.index[ch] for ch in set(query) if ch in self.index]] = 1
            upto = np.cumsum(found[self.names.flat])
            return upto[self.names.starts + self.lengths] - upto[self.names.starts - 1]
        v, u, carried = self.full.copy(), np.empty_like(self.full), np.empty_like(self.full)
        for ch in query:
            np.bitwise_and(v, self.masks[self.index.get(ch, absent)], out=u)
            np.add(v, u, out=carried)
            np.subtract(v, u, out=v)
            np.bitwise_or(v, carried, out=v)
        bound = self.lengths - np.bitwise_count(v & self.full).astype(np.int64)
        if self.long_rows.size:
            q = np.zeros(self.counts.shape[1], dtype=np.int32)
            for ch in query:
                q[self.index.get(ch, absent)] += 1
            q[absent] = 0
            bound[self.long_rows] = np.minimum(self.counts, q).sum(axis=1)
        return bound

    def upper_bounds(self, query: str) -> np.ndarray:
        total = self.lengths + len(query)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(total > 0, 2.0 * self.matched_upper(query) / np.maximum(total, 1), 1.0)
