"""Token counts of whole texts from a tokenizer compiled to two finite-state transducers.

The first transducer reads character classes and marks where the tokenizer's
words start. A batch is cut into chunks that are read side by side: each chunk
gives a map from every state before it to the state after it, a prefix scan
composes the maps, and a second pass from the now known states marks the
starts.

The second reads the bytes of one word. After each byte, the encoding of the
word so far has one last token; which one depends only on the open tokens that
reach into the word so far, so they are the state. A transition carries by how
many tokens the encoding grows or shrinks. States are made when a text first
needs them and stay with the Python worker for its later tasks.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mizan.llm.common import map_batches
from mizan.llm.token_store import tokenizer_path
from mizan.tables import read_table

TOKEN_LIMIT = 512
#: States (about 0.5 KB each) and counted words that a worker keeps; beyond that it starts anew.
MOST_STATES, MOST_WORDS = 400_000, 600_000
#: Bytes of text worked on at once, or one text where that is longer, and characters in a chunk.
PIECE_BYTES, CHUNK = 2 << 20, 256

# What a character is to the word splitter. QUOTE_1 and QUOTE_2 start a contraction with so many letters;
# SPACE and BREAK are the last white space before a word, GAP is any other white space.
LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, SPACE, BREAK, GAP = range(8)
# What the splitter has read last. After DONE a new word starts; OPEN is a space that the next word includes.
DONE, LETTERS, NUMBERS, OTHERS, OPEN, GAPS, LAST, LAST_BUT_ONE = range(8)
CONTRACTIONS = {1: "stmd", 2: ("re", "ve", "ll")}


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by symbol and state; symbols from 8 on begin a text."""
    fresh = [LETTERS, NUMBERS, OTHERS, LAST, LAST_BUT_ONE, OPEN, DONE, GAPS]
    going_on = {LETTERS: {LETTER}, NUMBERS: {NUMBER}, OTHERS: {OTHER, QUOTE_1, QUOTE_2}, GAPS: {GAP},
                OPEN: {LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2}}
    after, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol in range(8):
        after[symbol], after[symbol + 8] = fresh[symbol], fresh[symbol]
        for state, symbols in going_on.items():
            if symbol in symbols:
                after[symbol, state], starts[symbol, state] = OTHERS if symbol in (QUOTE_1, QUOTE_2) else fresh[symbol], False
        after[symbol, [LAST, LAST_BUT_ONE]], starts[symbol, [LAST, LAST_BUT_ONE]] = [DONE, LAST], False
    return after, starts


AFTER, STARTS = _splitter()


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, GAP or OTHER for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    first = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[first == ord("L")], kinds[first == ord("N")], kinds[first == ord("Z")] = LETTER, NUMBER, GAP
    kinds[[*range(9, 14), 0x85]] = GAP
    return kinds


def word_starts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words start in code points ``chars``; ``begins`` marks the first one of each text."""
    n = len(chars)
    symbols = _classes()[chars]
    ahead = np.concatenate([chars[1:], np.zeros(3, chars.dtype)])
    same = np.concatenate([~begins[1:], np.zeros(3, bool)])
    gap = symbols == GAP
    last = gap & same[:n] & ~np.append(gap[1:], True)
    symbols[last] = np.where(chars[last] == ord(" "), SPACE, BREAK)
    quotes = np.flatnonzero((chars == ord("'")) & same[:n])
    one, two = ahead[quotes], ahead[quotes + 1]
    symbols[quotes[np.isin(one, [ord(c) for c in CONTRACTIONS[1]])]] = QUOTE_1
    pairs = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in CONTRACTIONS[2]])
    symbols[quotes[pairs & same[quotes + 1]]] = QUOTE_2
    symbols[begins] += 8

    rows = -(-n // CHUNK)
    table = np.zeros((rows, CHUNK), np.uint8)
    table.reshape(-1)[:n] = symbols
    table = np.ascontiguousarray(table.T)
    table *= 8
    after, starts = AFTER.reshape(-1), STARTS.reshape(-1)
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in table:
        maps = after.take(column[:, None] + maps)
    step = 1
    while step < rows:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], 1)
        step *= 2
    state = np.concatenate([[DONE], maps[:-1, DONE]]).astype(np.uint8)
    out = np.empty(table.shape, bool)
    for i, column in enumerate(table):
        place = column + state
        out[i] = starts.take(place)
        state = after.take(place)
    return out.T.reshape(-1)[:n]


class MergeTransducer:
    """Counts the tokens of one word, byte by byte, as the tokenizer's merges would leave them."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            model = json.load(f)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown += [b for b in range(256) if b not in set(shown)]
        # The file shows every byte as one character: printable ones as themselves, the others from 256 on.
        letters = {chr(b) if i < 188 else chr(256 + i - 188): b for i, b in enumerate(shown)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.special = [t["content"] for t in model["added_tokens"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.children: list[dict[int, int]] = [{}]
        self.token: list[str | None] = [None]
        for t in [*letters, *self.parts]:
            node = 0
            for c in t:
                if letters[c] not in self.children[node]:
                    self.children[node][letters[c]] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][letters[c]]
            self.token[node] = t
        self.forget()

    def forget(self) -> None:
        # Per state, its open tokens: the place in the tree of tokens, the token before it, and the tokens up to there.
        self.states = {((0, "", 0),): 0}
        self.open = list(self.states)
        self.steps: dict[int, tuple[int, int]] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int, int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.counted = {s.encode(): 1 for s in self.special}

    def edge(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """The pieces that stand at one side of a token while it is merged, each with the ranks that make and end it."""
        found = self.edges.get((token, side))
        if found is None:
            found, piece, end = [], token, len(self.rank)
            while piece:
                parts = self.parts.get(piece)
                made = self.rank[parts] if parts else -1
                found.append((piece, made, end))
                piece, end = parts[side] if parts else "", made
            self.edges[token, side] = found
        return found

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether no merge joins pieces of ``a`` and ``b`` when they follow each other."""
        if not a:
            return True
        found = self.apart.get((a, b))
        if found is None:
            found = True
            for x, made_x, end_x in self.edge(a, 1):
                for y, made_y, end_y in self.edge(b, 0):
                    # Of equal merges the left one comes first.
                    if max(made_x, made_y) < self.rank.get((x, y), -1) < min(end_x, end_y + 1):
                        found = False
            self.apart[a, b] = found
        return found

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and by how many tokens the encoding changes."""
        going_on, last, grown = [], None, 0
        for node, before, count in self.open[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and self.stay_apart(before, token):
                last, grown = token, count + 1
            if self.children[node]:
                going_on.append((node, before, count))
        after = (*((node, before, count - grown) for node, before, count in going_on), (0, last, 0))
        number = self.states.setdefault(after, len(self.open))
        if number == len(self.open):
            self.open.append(after)
        self.steps[state << 8 | byte] = number, grown
        return number, grown

    def count(self, word: bytes) -> int:
        if word in self.counted:
            return self.counted[word]
        state = total = 0
        steps = self.steps
        for byte in word:
            found = steps.get(state << 8 | byte)
            state, grown = found or self.step(state, byte)
            total += grown
        self.counted[word] = total
        return total


@lru_cache(2)
def transducer(file: str) -> MergeTransducer:
    """One per Python worker and tokenizer, so what it has learned serves later tasks."""
    return MergeTransducer(file)


def count_tokens(texts: pa.Array, file: str) -> np.ndarray:
    """Tokens of each text as the tokenizer gives them; NULL and empty texts have none.

    A special token's string inside a text is that one token.
    """
    machine = transducer(file)
    special = re.compile("|".join(map(re.escape, sorted(machine.special, key=len, reverse=True))).encode() or b"(?!)")
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out, i = np.zeros(len(texts), np.int64), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE_BYTES, "right")) - 1)
        ends = offsets[i:j + 1] - offsets[i]
        if ends[-1]:
            raw = texts.buffers()[2].slice(offsets[i], ends[-1]).to_pybytes()
            out[i:j] = _count_piece(raw, ends, machine, special)
        i = j
    return out


def _count_piece(raw: bytes, ends: np.ndarray, machine: MergeTransducer, special: re.Pattern) -> np.ndarray:
    heads = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    marks = [m.span() for m in special.finditer(raw)]
    # A special string that two texts only form together isn't one.
    marks = [(a, b) for a, b in marks if np.searchsorted(ends, a, "right") == np.searchsorted(ends, b, "left")]
    begins = np.zeros(len(raw) + 1, bool)
    begins[ends] = True
    begins[[x for m in marks for x in m]] = True
    starts = word_starts(chars, begins[:-1][heads])
    for a, b in marks:
        starts[np.searchsorted(heads, a) + 1:np.searchsorted(heads, b)] = False
    places = heads[starts]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [
        None, pa.py_buffer(np.append(places, len(raw))), pa.py_buffer(raw)])
    known = pc.dictionary_encode(words)
    if len(machine.open) > MOST_STATES or len(machine.counted) > MOST_WORDS:
        machine.forget()
    counts = np.fromiter(map(machine.count, known.dictionary.to_pylist()), np.int64, len(known.dictionary))
    total = np.concatenate([[0], np.cumsum(counts[known.indices.to_numpy()])])
    return np.diff(total[np.searchsorted(places, ends)])


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per row of ``docs`` (``doc_id, text``).

    ``n_bytes`` is the text's length in UTF-8; ``over_limit`` tells whether it
    has more than ``limit`` tokens. NULL and empty texts have 0 of both. Every
    row is kept, repeated ones too; other columns are ignored; an empty table
    gives an empty result. The tokenizer must be a byte-level BPE one without
    a normaliser.
    """
    file = tokenizer_file or tokenizer_path()

    def count(b: pa.RecordBatch) -> pa.RecordBatch:
        n = count_tokens(b.column(1), file)
        size = pc.fill_null(pc.binary_length(b.column(1)), 0).cast(pa.int64())
        return pa.RecordBatch.from_arrays([b.column(0), size, pa.array(n), pa.array(n > limit)],
                                          names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length in tokens of every document, to plan context windows and spending before anything is encoded."""
    return with_token_counts(read_table(spark, base_dir, "documents"))
