"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut at white space into pieces that never share a token.  Pieces
not seen before are encoded together: the symbols of all their pre-tokens lie
in one flat array, and each merge round finds every word's lowest-ranked
pair by binary search in the sorted pair keys and merges all its occurrences
at once.  Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.llm.common import chunks_by_size, small_text_batches

# The split pattern of the vocabulary: contractions, letters, digits, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that the split pattern treats as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white-space character before it, or the rest of a longer run of white space.
PIECE = f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}][^{SPACE}])|[{SPACE}]+"

CACHED_PIECES = 600_000
CHARS_AT_ONCE = 1_000_000
UNRANKED = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge table, token bytes and special tokens of one tokenizer file (about 2 MB)."""

    def __init__(self, spec: dict):
        model, to_byte = spec["model"], byte_characters()
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array([ids[x] for x in column], np.int64) for column in
                               ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged[order]
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in to_byte.items():
            self.byte_ids[byte] = ids[character]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = 1 + max(chain(ids.values(), self.special.values()))
        self.token_bytes = [b""] * size
        for token, number in ids.items():
            self.token_bytes[number] = bytes(to_byte[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file (JSON) through Spark, from any file system."""
    if "://" not in path:
        path = f"file://{path}"
    body = spark.read.format("binaryFile").load(path).select("content").first()[0]
    return Vocabulary(json.loads(bytes(body)))


def ranked_pairs(vocabulary: Vocabulary, symbols: np.ndarray, last: np.ndarray,
                 at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged token of the pairs that start at the given places."""
    key = symbols[at] << 32 | symbols[np.minimum(at + 1, len(symbols) - 1)]
    found = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
    known = (vocabulary.keys[found] == key) & ~last[at]
    return np.where(known, vocabulary.ranks[found], UNRANKED), vocabulary.merged[found]


def merge_words(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in word order, and the number of tokens of each word.

    ``symbols`` holds the words' bytes as token ids, one word after another.
    A merged token's pairs always rank after the pair that made it, so all
    occurrences of a word's lowest pair can merge in the same round.
    """
    word = np.repeat(np.arange(len(lengths)), lengths)
    last = np.append(word[1:] != word[:-1], True)[:len(word)]
    rank, merged = ranked_pairs(vocabulary, symbols, last, np.arange(len(symbols)))
    done_words, done_symbols = [], []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, last[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        over = lowest == UNRANKED
        done_words.append(word[over])
        done_symbols.append(symbols[over])
        hits = np.flatnonzero((rank == lowest) & ~over)
        # In a run of overlapping hits such as "aaa", every second one merges, from the left.
        place = np.arange(len(hits))
        new_run = np.append(True, np.diff(hits) != 1)[:len(hits)]
        hits = hits[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        symbols[hits] = merged[hits]
        last[hits] = last[hits + 1]
        changed = np.zeros(len(symbols), bool)
        changed[hits] = changed[hits - 1] = True
        keep = ~over
        keep[hits + 1] = False
        symbols, word, last, rank, merged, changed = (x[keep] for x in (symbols, word, last, rank, merged, changed))
        at = np.flatnonzero(changed)
        rank[at], merged[at] = ranked_pairs(vocabulary, symbols, last, at)
    if not done_words:
        return symbols, np.zeros(len(lengths), np.int64)
    word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


class PieceEncoder:
    """Encodes texts piece by piece; pieces met before come from a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        import re
        self.vocabulary = vocabulary
        self.find_pieces = re.compile(PIECE).findall
        self.find_pre_tokens = regex.compile(PRE_TOKEN).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.cut_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else None
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        if self.cut_special and any(token in text for token in self.vocabulary.special):
            return [piece for part in self.cut_special(text)
                    for piece in ([part] if part in self.vocabulary.special else self.find_pieces(part))]
        return self.find_pieces(text)

    def pre_tokens(self, piece: str) -> list[str]:
        """The pieces' split; plain words, also with one sign after them, need no pattern."""
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha():
            return [piece]
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return [piece[:-1], piece[-1]]
        return self.find_pre_tokens(piece)

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not in the cache yet."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        if not self.known:
            self.known = {t: np.uint32(i).tobytes() for t, i in self.vocabulary.special.items()}
        new = list(pieces.difference(self.known))
        if not new:
            return
        parts = [self.pre_tokens(piece) for piece in new]
        encoded = [token.encode() for token in chain.from_iterable(parts)]
        symbols = self.vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        ids, sizes = merge_words(self.vocabulary, symbols, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        token_ends = np.append(0, np.cumsum(sizes))
        piece_ends = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))))
        bounds = (token_ends[piece_ends] * 4).tolist()
        packed = ids.astype("<u4").tobytes()
        self.known.update((piece, packed[a:b]) for piece, a, b in zip(new, bounds, bounds[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.pieces(text) for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def encoder(vocabulary: Vocabulary):
    """A column function from text to packed token ids; null counts as empty."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece_encoder = PieceEncoder(vocabulary)
        for texts in batches:
            filled = (text if text is not None else "" for text in texts)
            yield pd.Series([ids for some in chunks_by_size(filled, len, CHARS_AT_ONCE)
                             for ids in piece_encoder.encode(some)], dtype=object)
    return encode


def decoder(vocabulary: Vocabulary):
    """A column function from packed token ids to text; special tokens are kept."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = vocabulary.token_bytes.__getitem__
        for packed in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                             for ids in packed], dtype=object)
    return decode


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of each whole text.

    Null and empty texts get no tokens.  Other columns stay as they are; a
    column already named like the result is replaced.
    """
    small_text_batches(docs.sparkSession)
    return docs.withColumn(ids, encoder(vocabulary)(F.col(text)))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; null ids give an empty text."""
    small_text_batches(docs.sparkSession)
    return docs.withColumn(text, decoder(vocabulary)(F.col(ids)))


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: token count, and SHA-256 of the token ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select("doc_id", n_tokens(F.col("token_ids")).alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
