"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Merges spread: text that arrives later can still change how a word's earlier
letters are merged, but only so far back.  ``sufficient_lookahead`` computes
that distance from the merge list.  The encoder therefore holds one window of a
word, and emits each token as soon as it lies further back than that, so a word
of any length takes constant memory.  Most words fit one window: those that are
new in a stretch of text are merged side by side, and their tokens are
remembered up to a fixed number of words.

The decoder is a state machine too: it takes token ids in any portions and
returns text as soon as its bytes are complete.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postwave.llm.words import text_slices

MOST_WORDS = 500_000
_STRETCH = 1 << 18
_LONG = 100
_FRAME = np.array([ord(" "), ord("\n")], np.uint32)

#: Finds characters other than Latin without combining marks and common
#: punctuation; without them, normalising is no more than lower case, and ASCII
#: characters are their own byte letters.
_OTHER = re.compile("[^\t-\r\x20-\x7e\x80-\u012f\u0131-\u024f\u2010-\u2027\u20ac]")


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many letters back from the end of a text further text can change its tokens.

    A merge across the end of what is settled unsettles its left part.  The
    next merge to do so must come later in the list, and its right part must
    begin with what was unsettled before.  The longest such chain is the bound.
    """
    reach: dict[str, int] = {}
    most = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        chain = before + len(left)
        if chain > reach.get(left, 0):
            reach[left] = chain
            most = max(most, chain)
    return most + 1  # the last letter carries the end mark, known only at the end


@functools.cache
def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + n) for n, b in enumerate(others)}


class Bpe:
    """Encoder and decoder of one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids: dict[str, int] = dict(model["vocab"])
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.lookahead = sufficient_lookahead(pairs)
        # a merge by its two tokens' numbers: its rank, and the token it makes
        self._ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._made = [self.ids[a + b] for a, b in pairs]
        self.byte_text = (parsed.get("decoder") or {}).get("type") == "ByteLevel"
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        library = Tokenizer.from_str(spec)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        steps = [n["type"] for n in (parsed.get("normalizer") or {}).get("normalizers", [])]
        self._drops_space = steps == ["NFC", "Replace", "Lowercase"]
        first = ((parsed.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self._pattern = regex.compile(first["pattern"]["Regex"]) if first.get("type") == "Split" and first["invert"] else None
        self._byte_letters = byte_letters()
        self._line_codes = np.array([b if b in b" \n" else ord(self._byte_letters[b]) for b in range(256)], np.uint32)
        self._pattern_or_space = self._pattern and regex.compile(f"{self._pattern.pattern}| ")
        self._side_by_side = _SideBySide(self.ids, self.suffix, self._ranks, self._made)

    def chunks(self, text: str) -> Iterator[list[str] | str]:
        """Lists of parts of a text that are encoded independently, a stretch at a time.

        They are what white space parts, or single words where the tokenizer
        keeps white space.  A special token in the text comes alone, as a string.
        """
        parts = self._special.split(text) if self._special and "<" in text else [text]
        for k, part in enumerate(parts):
            if k % 2:
                yield part
            elif not self._drops_space:
                yield [part]
            else:
                for stretch in _stretches(part):
                    if _OTHER.search(stretch):
                        yield self._normalizer.normalize_str(stretch).split(" ")
                    else:
                        yield stretch.lower().split()

    def words(self, chunk: str) -> list[str]:
        """The words of one part, in byte letters."""
        if self._pattern is None or _OTHER.search(chunk):
            return [word for word, _ in self._splitter.pre_tokenize_str(chunk)]
        found = self._pattern.findall(chunk)
        return found if chunk.isascii() else [w.encode().decode("latin-1").translate(self._byte_letters) for w in found]

    def encode_chunks(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """Token ids of distinct short chunks, each packed as an array of 32-bit integers."""
        plain, others = sorted(chunks, key=len), []
        if self._pattern is None or _OTHER.search(" ".join(plain)):
            others = [c for c in plain if self._pattern is None or _OTHER.search(c)]
            plain = sorted(set(plain).difference(others), key=len)
        packed = {}
        if plain:
            lines = "\n".join(self._pattern_or_space.findall(" ".join(plain)))
            packed |= zip(plain, self._side_by_side.merge(self._line_codes[np.frombuffer(lines.encode(), np.uint8)]))
        if others:
            lines = "\n \n".join("\n".join(self.words(chunk)) for chunk in others)
            packed |= zip(others, self._side_by_side.merge(np.frombuffer(lines.encode("utf-32-le"), np.uint32)))
        return packed

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word in byte letters."""
        return [i for settled in self.stream_word(word) for i in settled]

    def stream_word(self, word: str) -> Iterator[list[int]]:
        """The same ids, given out as soon as no later letter can change them."""
        window: list[int] = []
        for start in range(0, len(word), self.lookahead):
            letters = list(word[start:start + self.lookahead])
            ended = start + self.lookahead >= len(word)
            if ended:
                letters[-1] += self.suffix
            window += [self.ids[c] for c in letters if c in self.ids]  # other letters vanish
            merged = self._merge(window)
            if ended:
                yield merged
                return
            settled, done, count = len(window) - self.lookahead, 0, 0
            for token in merged:
                done += len(self.tokens[token])
                if done > settled:
                    done -= len(self.tokens[token])
                    break
                count += 1
            yield merged[:count]
            window = window[done:]

    def _merge(self, letters: list[int]) -> list[int]:
        """Apply the merge list: the earliest merge that fits goes first, from the left."""
        parts, rank_of, made, never = letters[:], self._ranks.get, self._made, len(self._made)
        ranks = [rank_of(a << 32 | b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] = token = made[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | token, never)
            if i < len(ranks):
                ranks[i] = rank_of(token << 32 | parts[i + 1], never)
        return parts


class _SideBySide:
    """Merges many words at once: each round makes the next merge of every word that has one."""

    def __init__(self, ids: dict[str, int], suffix: str, ranks: dict[int, int], made: list[int]):
        self._word_end = max(ids.values()) + 1  # no merge has these two
        self._chunk_end = self._word_end + 1
        letters = [t for t in ids if len(t) == 1]
        self._letters = np.full(max(map(ord, [*letters, " "])) + 2, -1)
        for letter in letters:
            self._letters[ord(letter)] = ids[letter]
        self._last_letters = np.full_like(self._letters, -1)
        for letter in letters:
            self._last_letters[ord(letter)] = ids.get(letter + suffix, -1)
        for table in self._letters, self._last_letters:
            table[ord("\n")], table[ord(" ")] = self._word_end, self._chunk_end
        pairs = np.fromiter(ranks, np.int64, len(ranks))
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.fromiter(ranks.values(), np.int64, len(ranks))[order], len(made))
        self._made, self._never = np.array(made, np.int64), len(made) << 32

    def _order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Numbers by which pairs are merged: the earliest merge goes first, from the left."""
        pairs = left << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._ranks[at] << 32, self._never) | place

    def merge(self, lines: np.ndarray) -> list[bytes]:
        """Packed ids of each chunk.

        ``lines`` are the characters of a text with a word in byte letters on
        each line, and a space on the line between two chunks.  With the longest
        last, later rounds pass over few of them.
        """
        codes = np.concatenate([_FRAME, lines, _FRAME[::-1]])
        codes = np.minimum(codes, len(self._letters) - 1)
        parts = self._letters[codes]
        last = np.flatnonzero(parts[1:] >= self._word_end)
        parts[last] = self._last_letters[codes[last]]
        parts = parts[parts >= 0]  # other letters vanish

        place = np.arange(len(parts))
        before, after = place - 1, place + 1
        order = self._order(parts, np.append(parts[1:], self._chunk_end), place)
        starts = np.flatnonzero(parts >= self._word_end)
        while len(starts):
            first = np.minimum.reduceat(order, starts)
            going = first < self._never
            starts, first = starts[going], first[going]
            left, made = first & 0xFFFFFFFF, self._made[first >> 32]
            right, previous = after[left], before[left]
            following = after[right]
            parts[left], parts[right] = made, -1
            after[left], before[following] = following, left
            order[right] = self._never
            order[left] = self._order(made, parts[following], left)
            order[previous] = self._order(parts[previous], made, previous)

        parts = parts[(parts >= 0) & (parts != self._word_end)]
        ends = (np.flatnonzero(parts == self._chunk_end) * 4).tolist()
        packed = parts.astype(np.int32).tobytes()
        return [packed[start + 4:end] for start, end in zip(ends, ends[1:])]


def _stretches(text: str) -> Iterator[str]:
    """Cut a long text behind spaces, which no word contains."""
    start = 0
    while len(text) - start > _STRETCH:
        cut = text.rfind(" ", start, start + _STRETCH)
        if cut < start:
            cut = text.find(" ", start + _STRETCH)
        if cut < 0:
            break
        yield text[start:cut + 1]
        start = cut + 1
    yield text[start:]


class Decoder:
    """Turns token ids, fed in any portions, into text.

    With byte letters the text is their bytes' UTF-8; a character cut by the
    end of a portion waits for the next.  Tokenizers without a decoder show
    their tokens parted by spaces, end-of-word marks included.
    """

    def __init__(self, bpe: Bpe):
        self._tokens = bpe.tokens
        self._bytes = {ord(c): b for b, c in byte_letters().items()} if bpe.byte_text else None
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` complete; ids outside the vocabulary vanish."""
        try:
            tokens = list(map(self._tokens.__getitem__, ids))
        except KeyError:
            tokens = [self._tokens[i] for i in ids if i in self._tokens]
        if self._bytes is not None:
            return self._utf8.decode("".join(tokens).translate(self._bytes).encode("latin-1"))
        text = " ".join(tokens)
        if self._started and tokens:
            text = " " + text
        self._started |= bool(tokens)
        return text

    def finish(self) -> str:
        """What is left of a character that never became complete."""
        return self._utf8.decode(b"", final=True)


@functools.lru_cache(maxsize=4)
def load(spec: str) -> Bpe:
    return Bpe(spec)


def read_spec(path: str) -> str:
    """A tokenizer file's text, read once where the job is started and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Packed ids by text, computed at first use and forgotten when too many."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self._encode(text)
        if len(text) < _LONG:
            self.make_room()
            self[text] = packed
        return packed

    def make_room(self) -> None:
        if len(self) >= MOST_WORDS:
            self.clear()


class TextEncoder:
    """A function from whole texts to their ids, packed as an array of type ``kind``."""

    def __init__(self, bpe: Bpe, encode_word: Callable[[str], list[int]], kind: str):
        words = Remembered(lambda word: array(kind, encode_word(word)).tobytes())
        self._bpe = bpe
        self._special = {text: array(kind, [i]).tobytes() for text, i in bpe.special.items()}
        self._chunks = Remembered(lambda chunk: b"".join(map(words.__getitem__, bpe.words(chunk))))

    def __call__(self, text: str | None) -> bytes:
        return b"".join(map(self._encode_part, self._bpe.chunks(text or "")))

    def _encode_part(self, part: list[str] | str) -> bytes:
        return self._special[part] if isinstance(part, str) else b"".join(map(self._chunks.__getitem__, part))


class StreamingEncoder(TextEncoder):
    """``TextEncoder`` with this module's own merging, which is fastest for many texts at once."""

    def __init__(self, bpe: Bpe):
        super().__init__(bpe, bpe.encode_word, "i")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        found: list[list[bytes]] = []
        waiting: list[tuple[list[bytes], list[str] | str]] = []
        letters = 0
        for text in texts:
            found.append([])
            for part in self._bpe.chunks(text or ""):
                waiting.append((found[-1], part))
                letters += min(len(text or ""), _STRETCH)
                if letters >= _STRETCH:
                    self._encode_parts(waiting)
                    waiting, letters = [], 0
        self._encode_parts(waiting)
        return [b"".join(ids) for ids in found]

    def _encode_parts(self, waiting: list[tuple[list[bytes], list[str] | str]]) -> None:
        """Add the ids of each part to its text's; short chunks not met before are merged together."""
        self._chunks.make_room()
        met = set().union(*(part for _, part in waiting if not isinstance(part, str)))
        self._chunks |= self._bpe.encode_chunks(c for c in met if c not in self._chunks and len(c) < _LONG)
        for ids, part in waiting:
            ids.append(self._encode_part(part))


def streaming_encoder(spec: str) -> StreamingEncoder:
    """An encoder of one's own for each task.

    Reading the file takes a fraction of a second, and what an encoder remembers
    must not fill the worker's memory in later tasks.
    """
    return StreamingEncoder(Bpe(spec))


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, token_ids`` of every whole text of ``docs(doc_id, text)``.

    ``spec`` is a tokenizer file's text.  A null or empty text has no tokens;
    rows repeat as in ``docs``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = streaming_encoder(spec)
        for part in text_slices(batches, 1 << 20):
            found = encoder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], names=["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``, to ``encoded(doc_id, token_ids)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = []
                for ids in part.column("token_ids"):
                    machine, values = Decoder(bpe), ids.values
                    portions = (values[k:k + _STRETCH].to_pylist() for k in range(0, len(values or ()), _STRETCH))
                    texts.append("".join(map(machine.feed, portions)) + machine.finish())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())],
                                                 names=["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")
