"""Byte-level BPE as a finite-state transducer that reads text once, and decoding of token streams.

Merging pairs until none is left gives the only sequence of tokens in which every two neighbours, merged alone, stay as
they are. So tokens can be read off from left to right: a machine guesses at each byte whether its token ends there, and
drops guesses whose last two tokens would not stay. It is made deterministic as texts need it: a state holds all open
guesses, and tokens that they share are emitted. A guess lives no longer than the longest token, which bounds the lookahead.

Null and empty texts have no tokens. Ids that no token has fail when decoded.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import annotate
from marketprep.llm.tokens import SPLIT

STRETCH = 1 << 20  # characters split at a time
MOST_STATES = 60_000  # pieces that need further states are read token by token
MOST_PAIRS = 500_000  # of neighbours, likewise forgotten
MOST_PIECES = 300_000  # a task forgets the tokens of earlier pieces beyond so many
DECODED = 1 << 16  # tokens decoded at a time
LETTERS = [bytes([b]) for b in range(256)]

Guess = tuple[tuple[int | None, ...], bytes]
Edge = tuple[bytes, int, int]


class State:
    """Open guesses: each the last emitted token, further tokens, and the bytes of an unfinished one, none in the last guess."""

    __slots__ = ("guesses", "steps")

    def __init__(self, guesses: tuple[Guess, ...]):
        self.guesses = guesses
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}


class Transducer:
    """Turns pieces of text into the ids of a vocabulary, given as the merge rank of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.ranks = ranks
        self.tokens = {k: token for token, k in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.known_edges: dict[int | None, tuple[list[Edge], list[Edge]]] = {}
        self.start = State((((None,), b""),))
        self.states = {self.start.guesses: self.start}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.longest = max(map(len, ranks))

    def edges(self, token: int | None) -> tuple[list[Edge], list[Edge]]:
        """What stands at the left and the right edge of a token while its bytes are merged, and from and until which rank.

        Always the pair of lowest rank is merged, the leftmost first. A token that its own bytes do not merge to has no edges.
        """
        if token is None:
            return [], []
        never = len(self.ranks)
        parts = [bytes([b]) for b in self.tokens[token]]
        left, right, clock = [(parts[0], -1, never)], [(parts[-1], -1, never)], -1
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                return [], []
            clock = max(clock, rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for edge, touched in ((left, at == 0), (right, at == len(parts) - 1)):
                if touched:
                    edge[-1] = (*edge[-1][:2], clock)
                    edge.append((parts[at], clock, never))
        return left, right

    def stay(self, before: int | None, token: int) -> bool:
        """Whether the merges leave two neighbours as they are; before the first token there is none.

        They do unless something at the right edge of one meets something at the left edge of the other that it merges
        with before either is merged inside its token. Of equal ranks the leftmost pair goes first.
        """
        for k in (before, token):
            if k not in self.known_edges:
                self.known_edges[k] = self.edges(k)
        left, get = self.known_edges[token][0], self.ranks.get
        for a, a_from, a_until in self.known_edges[before][1]:
            for b, b_from, b_until in left:
                rank = get(a + b)
                if rank is not None and a_until > max(rank, a_from, b_from) <= b_until:
                    return False
        return bool(left)

    def stays(self, pair: tuple[int | None, int]) -> bool:
        """What ``stay`` tells of a pair, remembered."""
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self.stay(*pair)
        return found

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after one more byte and the tokens that are certain now."""
        ahead: list[Guess] = []
        ended = None  # the one guess by which a token ends here
        for tokens, part in state.guesses:
            part += LETTERS[byte]
            if part in self.beginnings:
                ahead.append((tokens, part))
            if ended is None and part in self.ranks:
                token = self.ranks[part]
                if self.stays((tokens[-1], token)):
                    ended = (*tokens, token), b""
        ahead.append(ended)
        certain = ()
        if len(ahead[0][0]) > 1:
            shared = len(os.path.commonprefix([tokens for tokens, _ in ahead]))
            if shared > 1:
                certain = ended[0][1:shared]
                ahead = [(tokens[shared - 1 :], part) for tokens, part in ahead]
        guesses = tuple(ahead)
        after = self.states.setdefault(guesses, State(guesses))
        state.steps[byte] = after, certain
        return after, certain

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece. A piece that is a token as a whole is that token."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        state, out = self.start, []
        for byte in piece:
            known = state.steps.get(byte)
            if known is None:
                if len(self.states) >= MOST_STATES:
                    return self.follow(piece, out)
                known = self.step(state, byte)
            state, certain = known
            out += certain
        return (*out, *state.guesses[-1][0][1:])

    def follow(self, piece: bytes, certain: Sequence[int] = ()) -> tuple[int, ...]:
        """The tokens of one piece, of which the first are certain, by a single guess at a time and without making states.

        The longest next token is tried first. Only one guess can end at a place, so a place from which none leads on is not tried again.
        """
        ranks, pairs, longest, size = self.ranks, self.pairs, self.longest, len(piece)
        at = sum(len(self.tokens[token]) for token in certain)
        tokens, places, dead = [None, *certain], [at] * (len(certain) + 1), set()
        before = tokens[-1]
        while at < size:
            for end in range(min(at + longest, size), at, -1):
                part = piece[at:end]
                if part in ranks and end not in dead:
                    pair = before, ranks[part]
                    if pairs[pair] if pair in pairs else self.stays(pair):
                        before, at = pair[1], end
                        tokens.append(before)
                        places.append(at)
                        break
            else:
                dead.add(places.pop())
                tokens.pop()
                before, at = tokens[-1], places[-1]
        return tuple(tokens[1:])


def split_text(text: str, pattern: regex.Pattern, stretch: int = STRETCH) -> Iterator[list[str]]:
    """The matches of a pattern that covers all text, in lists of bounded size.

    The last match within a stretch may go on behind it, so it is read again with the next one.
    """
    at, end = 0, stretch
    while at < len(text):
        found = pattern.findall(text, at, end)
        if end < len(text):
            found.pop()
        if found:
            yield found
            at += sum(map(len, found))
            end = at + stretch
        else:
            end += end - at


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, file)))}


@cache
def load_encoder(path: str) -> Callable[[str | None], bytes]:
    """A function from text to token ids, as 32-bit integers in a row, shared by the tasks of a worker."""
    machine, pattern = Transducer(read_ranks(path)), regex.compile(SPLIT)
    known: dict[str, bytes] = {}

    def encode(text: str | None) -> bytes:
        ids = []
        for pieces in split_text(text or "", pattern):
            if len(known) > MOST_PIECES:
                known.clear()
            for piece in set(pieces).difference(known):
                known[piece] = array("i", machine.encode(piece.encode())).tobytes()
            ids.append(b"".join(map(known.__getitem__, pieces)))
        return b"".join(ids)

    return encode


def decode_stream(ids: Iterable[list[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text for lists of tokens as they arrive. Characters whose bytes are not complete wait for the next list.

    The decoder keeps the state of the UTF-8 sequence it is in. Bytes that form no character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in ids:
        yield decoder.decode(b"".join([tokens[k] for k in some]))
    yield decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of each text; a column of that name is replaced."""

    def make() -> Callable[[pa.Array], dict[str, pa.Array]]:
        encode = load_encoder(ranks_path)

        def function(column: pa.Array) -> dict[str, pa.Array]:
            found = [np.frombuffer(encode(t.as_py()), np.int32) for t in column]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return {"token_ids": pa.ListArray.from_arrays(ends, np.concatenate(found))}

        return function

    return annotate(docs, text, "token_ids array<int>", make)


def decode_tokens(docs: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's tokens, in place of the tokens; null ids give an empty text."""
    schema = docs.drop("decoded", ids).withColumn("decoded", F.lit("")).schema
    place = [f.name for f in schema][:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {k: token for token, k in read_ranks(ranks_path).items()}
        for batch in batches:
            lists = pc.fill_null(batch.column(ids), [])
            texts = ("".join(decode_stream((row.values[k : k + DECODED].to_numpy().tolist() for k in range(0, len(row.values), DECODED)), tokens)) for row in lists)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in place), pa.array(texts, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
