"""BPE encoding and decoding over a trie of distinct words.

Reads the vocabulary file of a word-level BPE tokenizer (words end in a marked
token).  The distinct words of a batch are laid out as a trie: sorted, so that
words with a common prefix stand together.  Every trie node holds the last
token of the encoding of its prefix.  That token is the one vocabulary entry
ending there that stays separate from the last token before it, so a node's
state follows from states above it, and shared prefixes are encoded once.  All
nodes of one depth are worked out at once; the few long words go one by one.
"""

from __future__ import annotations

import gc
import json
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finmart.llm.words import release_memory, text_slices

WORD_END = 256
#: Encodings kept between the slices of a batch, at most; beyond it, those of the last texts stay.
KEPT_WORDS = 150_000
#: Steps of the automaton, and pairs of tokens, that are remembered at most.
KEPT_STEPS = 400_000
#: Bytes of text encoded at once, which bounds a worker's memory.
SLICE = 2_000_000
#: Longer words, in bytes, are encoded one by one, as there are few of them at each depth.
LONG = 64
#: Kinds of bytes.  Letters include both bytes of À to ÿ; runs with an odd byte are split by the tokenizer's own rules.
_ODD, _LETTER, _DIGIT, _SIGN = range(4)
#: Texts of these letters, digits and signs are composed already, and Python splits them as the tokenizer does.
_PLAIN_TEXT = re.compile(r"[\t\n\r\x20-\x7e\u00c0-\u024f]*")
_PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and the byte of the lower-case letter."""
    kind, lower = np.full(256, _ODD, np.uint8), np.arange(256, dtype=np.uint8)
    kind[0x21:0x7F] = _SIGN
    kind[[ord("'"), ord("|")]] = _ODD  # they begin short forms and end special tokens
    kind[ord("0") : ord("9") + 1] = _DIGIT
    for first, last in (("A", "Z"), ("a", "z")):
        kind[ord(first) : ord(last) + 1] = _LETTER
    kind[[0xC3, *range(0x80, 0xC0)]] = _LETTER
    kind[[0x97, 0xB7]] = _ODD  # the signs × and ÷
    lower[ord("A") : ord("Z") + 1] += 32
    lower[0x80:0x9F] += 32
    return kind, lower


_KIND, _LOWER = _byte_tables()


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins, with the end of the last."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    found = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[found[0] : found[-1]], found - found[0]


def _pick_lists(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists that lie end to end, the picked ones end to end, and where each begins, with the end of the last."""
    size = sizes[picks]
    ends = np.concatenate([[0], np.cumsum(size)])
    shift = (np.cumsum(sizes) - sizes)[picks] - ends[:-1]
    return values[np.repeat(shift, size) + np.arange(ends[-1])], ends


class WordTrieBpe:
    """Encodes words by the merges of one tokenizer file."""

    def __init__(self, file_content: str):
        self.tokenizer = Tokenizer.from_str(file_content)
        model = json.loads(file_content)["model"]
        self.letters = _byte_letters()
        end = model["end_of_word_suffix"]

        def symbols(token: str) -> tuple[int, ...]:
            body = token.removesuffix(end)
            return (*(self.letters[c] for c in body), *([WORD_END] if body != token else []))

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ids = {symbols(t): i for t, i in model["vocab"].items() if not t.startswith("<|")}
        self.symbols = {i: s for s, i in self.ids.items()}
        vocab = model["vocab"]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._build_automaton()
        self.steps: dict[int, int] = {}
        self.separate: dict[int, bool] = {}
        self.kept: dict[str, bytes] = {}

    def _build_automaton(self) -> None:
        """Suffix automaton of the vocabulary.

        ``goto`` has the steps by state and symbol, ``back`` the state of the
        next shorter suffix, ``token`` the token that a state spells (or -1), and
        ``longest`` the state of the longest token that ends at a state.
        """
        goto: dict[int, int] = {}
        parents, tokens, depths = [0], [-1], [0]
        self.length = np.zeros(max(self.symbols) + 1, np.int64)  # in bytes
        for s, i in self.ids.items():
            if self._merge(s) != [i]:
                continue  # no merges lead to this entry
            at = 0
            for depth, c in enumerate(s, 1):
                key = at << 9 | c
                if key not in goto:
                    goto[key] = len(parents)
                    parents.append(key)
                    tokens.append(-1)
                    depths.append(depth)
                at = goto[key]
            tokens[at] = i
            self.length[i] = len(s) - (s[-1] == WORD_END)
        back, longest = [0] * len(parents), [0] * len(parents)
        for at in np.argsort(depths, kind="stable")[1:].tolist():
            before, c = parents[at] >> 9, parents[at] & 511
            b = back[before]
            while b and b << 9 | c not in goto:
                b = back[b]
            back[at] = goto.get(b << 9 | c, 0) if before else 0
            longest[at] = at if tokens[at] >= 0 else longest[back[at]]
        self.goto = goto
        self.back, self.longest, self.token = (np.array(x, np.int32) for x in (back, longest, tokens))
        keys = np.fromiter(goto, np.int64, len(goto))
        order = np.argsort(keys)
        self.goto_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.goto_states = np.fromiter(goto.values(), np.int32, len(goto))[order]

    def _step(self, at: int, symbol: int) -> int:
        """The automaton's next state; the steps taken are remembered."""
        start = at
        while at and at << 9 | symbol not in self.goto:
            at = self.back.item(at)
        to = self.steps[start << 9 | symbol] = self.goto.get(at << 9 | symbol, 0)
        return to

    def _next_states(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The automaton's next state from each state."""
        to, left = np.zeros(len(at), np.int32), np.arange(len(at))
        while len(left):
            key = at.astype(np.int64) << 9 | symbol
            k = np.searchsorted(self.goto_keys, key)
            found = self.goto_keys[k] == key
            to[left[found]] = self.goto_states[k[found]]
            more = ~found & (at > 0)
            left, at, symbol = left[more], self.back[at[more]], symbol[more]
        return to

    def _merge(self, symbols: Iterable[int]) -> list[int]:
        """Plain BPE: merge the best-ranked neighbours until none is left."""
        parts: list[int] = []
        for c in symbols:
            if c == WORD_END:
                parts[-1] = self.ids[(*self.symbols[parts[-1]], c)]
            else:
                parts.append(self.ids[(c,)])
        while len(parts) > 1:
            found = [(self.merges[p][0], k) for k, p in enumerate(zip(parts, parts[1:], strict=False)) if p in self.merges]
            if not found:
                break
            k = min(found)[1]
            parts[k : k + 2] = [self.merges[parts[k], parts[k + 1]][1]]
        return parts

    def _stay_separate(self, left: int, right: int) -> bool:
        """Whether no merge joins or changes these two tokens when they stand side by side."""
        apart = self.separate[left << 17 | right] = self._merge((*self.symbols[left], *self.symbols[right])) == [left, right]
        return apart

    def _are_separate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_separate`` for each pair of tokens."""
        pairs, at = np.unique(left.astype(np.int64) << 17 | right, return_inverse=True)
        known = self.separate
        return np.array([known[p] if p in known else self._stay_separate(p >> 17, p & 0x1FFFF) for p in pairs.tolist()], bool)[at]

    def _last_token(self, state: int, depth: int, last: list[int]) -> int:
        """The token that ends the encoding of the prefix at ``depth``."""
        at = self.longest.item(state)
        while at:
            token = self.token.item(at)
            before = depth - self.length.item(token)
            if not before:
                return token
            apart = self.separate.get(last[before] << 17 | token)
            if apart or (apart is None and self._stay_separate(last[before], token)):
                return token
            at = self.longest.item(self.back.item(at))
        raise ValueError("the vocabulary lacks a byte")

    def _last_tokens(self, state: np.ndarray, depth: np.ndarray, start: np.ndarray, last: np.ndarray) -> np.ndarray:
        """``_last_token`` for each prefix; ``last`` has the tokens of a word's shorter prefixes from ``start`` on."""
        out, left, at = np.empty(len(state), np.int32), np.arange(len(state)), self.longest[state]
        while len(left):
            if not at.all():
                raise ValueError("the vocabulary lacks a byte")
            token = self.token[at]
            before = depth[left] - self.length[token]
            fits = before == 0
            inner = np.flatnonzero(before)
            fits[inner] = self._are_separate(last[start[left[inner]] + before[inner] - 1], token[inner])
            out[left[fits]] = token[fits]
            left, at = left[~fits], self.longest[self.back[at[~fits]]]
        return out

    def _encode_long(self, word: bytes) -> bytes:
        """Token ids of one word, byte by byte."""
        at, last = 0, [-1]  # the last token at each depth
        for depth, symbol in enumerate(word, 1):
            key = at << 9 | symbol
            at = self.steps[key] if key in self.steps else self._step(at, symbol)
            if depth < len(word):
                last.append(self._last_token(at, depth, last))
        n = len(word)
        ids = [self._last_token(self._step(at, WORD_END), n, last)]
        while n := n - self.length.item(ids[-1]):
            ids.append(last[n])
        return struct.pack(f"{len(ids)}i", *reversed(ids))

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids, as packed 32-bit integers, of each distinct word, by one pass over their trie, depth by depth."""
        out: dict[str, bytes] = {}
        short = []
        for word in sorted(words):  # UTF-8 keeps the order of code points
            if len(word) * 4 > LONG and len(coded := word.encode()) > LONG:
                out[word] = self._encode_long(coded)
            else:
                short.append(word)
        data, offsets = _text_bytes(pa.array(short, pa.string()))
        start, size = offsets[:-1], np.diff(offsets)
        last = np.empty(len(data), np.int32)  # the last token of each word's prefixes
        ends = np.empty(len(short), np.int32)  # the state after each whole word
        word, node, state, depth = np.arange(len(short)), np.zeros(len(short), np.int64), np.zeros(len(short), np.int32), 0
        while len(word):
            symbol = data[start[word] + depth]
            depth += 1
            first = np.append(True, (node[1:] != node[:-1]) | (symbol[1:] != symbol[:-1]))
            node = np.cumsum(first) - 1
            state = self._next_states(state[first], symbol[first])[node]
            longer = size[word] > depth
            ends[word[~longer]] = state[~longer]
            word, node, state = word[longer], node[longer], state[longer]
            if len(word):
                # the last byte carries the word end, so it is no inner node of the trie
                first = np.append(True, node[1:] != node[:-1])
                token = self._last_tokens(state[first], np.full(first.sum(), depth), start[word[first]], last)
                last[start[word] + depth - 1] = token[np.cumsum(first) - 1]
        word, left = np.arange(len(short)), size
        token = self._last_tokens(self._next_states(ends, np.full(len(short), WORD_END)), size, start, last)
        found = []
        while len(word):
            found.append((word, token))
            left = left - self.length[token]
            word, left = word[left > 0], left[left > 0]
            token = last[start[word] + left - 1]
        if found:
            of, ids = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
            packed = ids[np.argsort(of, kind="stable")].tobytes()
            to = (4 * np.cumsum(np.bincount(of))).tolist()
            out |= {w: packed[a:b] for w, a, b in zip(short, [0, *to], to, strict=False)}
        return out

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, normalised as the tokenizer does."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if "<|" not in text and _PLAIN_TEXT.fullmatch(text):
            return _PLAIN_WORDS.findall(text.lower())
        out: list[str] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))
                out.extend(bytes(map(self.letters.__getitem__, w)).decode() for w, _ in words)
        return out

    def split_all(self, runs: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words of texts without white space, which of them the texts hold in turn, and how many each text holds."""
        data, offsets = _text_bytes(runs)
        kind = _KIND[data]
        odd = np.diff(np.concatenate([[0], np.cumsum(kind == _ODD)])[offsets]) > 0
        first = kind == _DIGIT
        first[1:] |= kind[1:] != kind[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        at = np.flatnonzero(first)
        run = np.searchsorted(offsets, at, side="right") - 1
        ends = pa.py_buffer(np.append(at, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(_LOWER[data])]).filter(pa.array(~odd[run]))
        run = run[~odd[run]]
        others = [self.split(text) for text in runs.filter(pa.array(odd)).to_pylist()]
        words = pa.concat_arrays([words.cast(pa.string()), pa.array([w for part in others for w in part], pa.string())])
        run = np.concatenate([run, np.repeat(np.flatnonzero(odd), [len(part) for part in others])])
        coded = pc.dictionary_encode(words)
        return coded.dictionary.to_pylist(), coded.indices.to_numpy()[np.argsort(run, kind="stable")], np.bincount(run, minlength=len(runs))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of whole texts; missing and empty texts have none.

        No word spans white space, so the distinct runs between white space
        are encoded, and the texts put together from them.
        """
        runs = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(runs.flatten())
        words, word, n_words = self.split_all(coded.dictionary)
        new = {w for w in words if w not in self.kept}
        self.kept |= self.encode_words(new - self.special.keys())
        self.kept |= {w: struct.pack("i", self.special[w]) for w in new & self.special.keys()}
        found = [self.kept[w] for w in words]
        if len(self.kept) > KEPT_WORDS:
            self.kept = dict(zip(words, found, strict=True)) if len(words) < KEPT_WORDS else {}
        for remembered in (self.steps, self.separate):
            if len(remembered) > KEPT_STEPS:
                remembered.clear()
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, ends = _pick_lists(np.frombuffer(b"".join(found), np.int32), size, word)
        size = np.diff(ends[np.concatenate([[0], np.cumsum(n_words)])])
        ids, ends = _pick_lists(ids, size, coded.indices.to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends[runs.offsets.to_numpy() - runs.offsets[0].as_py()], pa.int32()), ids)


@lru_cache(maxsize=2)
def _shared_file(name: str) -> str:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordTrieBpe:
    found = WordTrieBpe(_shared_file(name))
    gc.freeze()  # its many small tables live as long as the worker, so they needn't be searched for garbage
    return found


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name to encode and decode with."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoder(name: str) -> Callable[[Column | str], Column]:
    """Column function from a text to its token ids (special tokens in the text count as such)."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _encoder(name)
        found = [bpe.encode_batch(part) for part in text_slices(texts, texts, SLICE)]
        bpe.kept = {}  # workers outlive the job, and later ones need their memory
        release_memory()
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(name: str) -> Callable[[Column | str], Column]:
    """Column function from token ids to the tokenizer's decoded text, special tokens included."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = _encoder(name).tokenizer
        if json.loads(_shared_file(name)).get("decoder") is not None:
            return pa.array([tokenizer.decode(i.as_py() or [], skip_special_tokens=False) for i in ids], pa.string())
        vocab = tokenizer.get_vocab(with_added_tokens=True)
        tokens = np.empty(max(vocab.values()) + 1, object)
        for token, i in vocab.items():
            tokens[i] = token
        return pa.array([" ".join(tokens[i.values.to_numpy()]) if i.is_valid else None for i in ids], pa.string())

    return decode
