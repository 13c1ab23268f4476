"""BPE encoding of whole texts in fragments that no token can span.

Every pair of neighbouring bytes inside some vocabulary token may be merged; a pair
that occurs inside none never is, so the text can be cut there for certain. Of those
cuts the ones in front of white space also hold for normalisation and
pre-tokenisation, which see nothing across them. Byte-level tokenizers also part words
and numbers from the marks behind them. Texts are cut there, each distinct fragment is
encoded once, and the ids are put together again.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import BLANKS, TEXT_BYTES, free_name, kept_for_tasks, portions, text_or_empty, with_results

#: Memory for the ids that a worker remembers; it starts afresh beyond that.
CACHED_BYTES = 80_000_000
#: What a remembered fragment takes besides its letters and ids.
ENTRY_BYTES = 170
#: Memory for the pieces of text whose number of ids a worker remembers; beyond it only the latest stay.
COUNTED_LETTERS = 16_000_000
#: Bytes of text whose tokens are counted or written together: the more, the fewer words are looked up again.
COUNTED_BYTES = 8_000_000
#: Letters of one or two bytes that no tokenizer takes for anything else.
PLAIN = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªºµ")


@lru_cache
def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 letters stand for themselves, the other bytes follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def inner_pairs(vocabulary: dict[str, int], word_end: str = "") -> set[tuple[int, int]]:
    """Pairs of neighbouring bytes that occur inside a token."""
    letters = byte_letters()
    pairs: set[tuple[int, int]] = set()
    for token in vocabulary:
        codes = [letters[c] for c in (token.removesuffix(word_end) if word_end else token) if c in letters]
        pairs.update(zip(codes, codes[1:], strict=False))
    return pairs


def certain_cuts(pairs: set[tuple[int, int]], added: list[dict], byte_level: bool) -> np.ndarray:
    """Whether a text can be cut between two neighbouring bytes, at ``256 * first + second``."""
    cuts = np.zeros((256, 256), bool)
    blanks = list(BLANKS.encode())
    joined = {first for first, second in pairs if second in blanks}
    cuts[np.ix_([b for b in range(256) if b not in joined and b not in blanks], blanks)] = True
    if byte_level:
        cuts[np.ix_(list((string.ascii_letters + string.digits).encode()), list(string.punctuation.encode()))] = True
    for token in added:
        inner = list(token["content"].encode())
        cuts[inner[:-1], inner[1:]] = False
    return cuts.ravel()


def is_byte_level(spec: dict) -> bool:
    """Whether a tokenizer takes texts as they are and parts words, numbers and marks as byte-level tokenizers do."""
    pre = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        return False
    return not any(t.get("single_word") for t in spec.get("added_tokens", []))


class KnownIds(dict):
    """Ids of pieces of text, which are remembered.

    A piece that is a single ``word`` goes straight to the merges, in the letters that
    ``spelt`` gives; whatever else there is goes through the whole tokenizer.
    """

    def __init__(self, tokenizer, word: str, spelt: dict[int, str]):
        super().__init__()
        self.tokenizer, self.model, self.size = tokenizer, tokenizer.model, 0
        self.word, self.spelt = re.compile(word), spelt
        #: Pieces met before the last fresh start; those met again are kept.
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            tokens = self.single_word(piece)
            ids = pack_ids(self.in_full(piece) if tokens is None else [token.id for token in tokens])
        self.size += ENTRY_BYTES + len(piece) + len(ids)
        if self.size > CACHED_BYTES // 2:
            self.older, self.size = dict(self), 0
            self.clear()
        self[piece] = ids
        return ids

    def single_word(self, piece: str) -> list | None:
        """The tokens of a piece that is a single word, else nothing."""
        return self.model.tokenize(piece.translate(self.spelt)) if self.word.fullmatch(piece) else None

    def in_full(self, piece: str) -> list[int]:
        """The ids that the whole tokenizer gives."""
        return self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids

    def count(self, piece: str) -> int:
        """How many ids a piece has; it is not remembered here."""
        tokens = self.single_word(piece)
        return len(self.in_full(piece) if tokens is None else tokens)

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece."""
        return pa.array(map(self.__getitem__, pieces.to_pylist()), pa.binary())

    def cut(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """The ids of each different stretch, the places of all stretches among those, and where each text's begin and end."""
        pieces, places, ends = self.parted(texts)
        ids = [self.look_up(p) for p in pieces]
        return pc.binary_join_element_wise(*ids, b"") if len(ids) > 1 else ids[0], places, ends


class KnownCounts:
    """How many ids pieces of text have. They are remembered in arrays, which hold far more pieces than their ids would allow."""

    def __init__(self, ids: KnownIds):
        self.ids = ids
        self.pieces, self.counts = pa.array([], pa.string()), np.array([], np.int32)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """The number of ids of each piece."""
        coded = pieces.dictionary_encode()
        met = coded.dictionary
        place = pc.index_in(met, self.pieces)
        new = place.is_null()
        fresh = met.filter(new)
        counts = np.empty(len(met), np.int32)
        unknown = new.to_numpy(zero_copy_only=False)
        counts[~unknown] = self.counts[place.drop_null().to_numpy()]
        counts[unknown] = np.fromiter(map(self.ids.count, fresh.to_pylist()), np.int32, len(fresh))
        if self.pieces.nbytes + fresh.nbytes > COUNTED_LETTERS:
            self.pieces, self.counts = met, counts
        elif len(fresh):
            self.pieces, self.counts = pa.concat_arrays([self.pieces, fresh]), np.concatenate([self.counts, counts[unknown]])
        return counts[coded.indices.to_numpy()]


class FragmentIds(KnownIds):
    """Ids of the fragments between certain cuts, white space included, for any tokenizer."""

    def __init__(self, tokenizer, spec: dict, pairs: set[tuple[int, int]]):
        added, byte_level = spec.get("added_tokens", []), is_byte_level(spec)
        self.cuts = certain_cuts(pairs, added, byte_level)
        word = f" ?(?:[{PLAIN}]+|[0-9]+|[{re.escape(string.punctuation)}]+)"
        if not byte_level or any(re.fullmatch(f"{word}| ", t["content"]) for t in added):
            word = "(?!)"  # nothing is certain to be a single word
        letters = {b: c for c, b in byte_letters().items()}
        super().__init__(tokenizer, word, {ord(c): "".join(letters[b] for b in c.encode()) for c in " " + PLAIN})

    def parted(self, texts: pa.Array) -> tuple[list[pa.Array], pa.Array, np.ndarray]:
        """The different fragments, the places of all fragments among those, and where each text's begin and end."""
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        letters = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        cut = np.zeros(len(letters) + 1, bool)
        cut[1:-1] = self.cuts[letters[:-1].astype(np.uint16) << 8 | letters[1:]]
        cut[edges] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        fragments = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(letters)])
        coded = fragments.dictionary_encode()
        return [coded.dictionary], coded.indices, np.searchsorted(starts, edges)


class WordIds(KnownIds):
    """Ids of the stretches of text between white space, for tokenizers that drop white space.

    Words are parted from their closing marks, as pre-tokenisation does, and written in
    small letters where capitals have the same ids.
    """

    def __init__(self, tokenizer, added: str):
        letters = {b: c for c, b in byte_letters().items()}
        normal = tokenizer.normalizer.normalize_str
        #: What normalising and pre-tokenising make of a plain letter.
        spelt = {ord(c): "".join(letters[b] for b in normal(c).encode()) for c in PLAIN}
        super().__init__(tokenizer, f"[{PLAIN}]+", spelt)
        parted = lambda c, m: len(tokenizer.pre_tokenizer.pre_tokenize_str(normal(c + m))) == 2
        self.marks = "".join(m for m in string.punctuation if m not in added and all(parted(c, m) for c in PLAIN))
        self.marked_word = f"^[{PLAIN}]+[{re.escape(self.marks)}]*$"
        self.caseless = all(spelt[ord(c)] == spelt[ord(c.lower())] for c in PLAIN)

    @staticmethod
    def fits(tokenizer, pairs: set[tuple[int, int]]) -> bool:
        """Whether white space has no ids and letters are always cut from marks."""
        if not tokenizer.normalizer or not tokenizer.pre_tokenizer or any(ord(b) in pair for b in BLANKS for pair in pairs):
            return False
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab,. c")] == ["ab", ",.", "c"]

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece; equal ones are looked up once."""
        coded = pieces.dictionary_encode()
        return super().look_up(coded.dictionary).take(coded.indices)

    def parted(self, texts: pa.Array) -> tuple[list[pa.Array], pa.Array, np.ndarray]:
        """The words and the marks of the different stretches, the places of all stretches among those, and where each text's begin and end."""
        parts = pc.ascii_split_whitespace(texts)
        coded = parts.flatten().dictionary_encode()
        whole = coded.dictionary
        marked = pc.match_substring_regex(whole, self.marked_word)
        words = pc.utf8_rtrim(whole, self.marks)
        words = pc.if_else(marked, pc.utf8_lower(words) if self.caseless else words, whole)
        marks = pc.if_else(marked, pc.utf8_ltrim(whole, PLAIN), "")
        return [words, marks], coded.indices, parts.offsets.to_numpy() - parts.offsets[0].as_py()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class FragmentEncoder:
    """Encodes texts with a tokenizer given as the JSON of its file."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        pairs = inner_pairs(spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or "")
        added = "".join(t["content"] for t in spec.get("added_tokens", []))
        fits = WordIds.fits(self.tokenizer, pairs)
        self.words = WordIds(self.tokenizer, added) if fits else FragmentIds(self.tokenizer, spec, pairs)
        self.counts = KnownCounts(self.words)

    def encode_all(self, texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[pa.Array]:
        """The ids of each text as little-endian unsigned 32-bit integers, in portions of about ``size`` bytes of text."""
        for part in portions(texts, size):
            ids, places, ends = self.words.cut(part)
            # A text's ids are those of neighbouring stretches, so only the ends between texts stay.
            _, offsets, data = ids.take(places).buffers()
            yield pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(np.frombuffer(offsets, np.int32)[ends]), data])

    def count_all(self, texts: pa.Array) -> Iterator[pa.Array]:
        """How many ids each text has, in portions of about ``COUNTED_BYTES`` of text."""
        for part in portions(texts, COUNTED_BYTES):
            pieces, places, ends = self.words.parted(part)
            counts = self.counts.look_up(pa.concat_arrays(pieces)).reshape(len(pieces), -1).sum(axis=0)
            yield pa.array(np.diff(np.concatenate([[0], np.cumsum(counts[places.to_numpy()], dtype=np.int64)])[ends]))

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all(pa.array([text])))[0].as_py()

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def encoder(tokenizer_json: str) -> FragmentEncoder:
    """The worker process's encoder, with the words that it remembers from earlier tasks."""
    return kept_for_tasks(("encoder", tokenizer_json), lambda: FragmentEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, a few MB, which goes to the tasks with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, text_column: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` plus ``token_ids`` (binary, four bytes an id) and ``n_tokens``.

    The ids equal those of encoding the whole text at once without special
    tokens. Null and empty texts have no ids. With ``decode`` the text that the
    tokenizer gives for the ids follows as ``decoded``, from the same worker. Columns
    named like the results are replaced; rows never change in number.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(tokenizer_json)
        for texts in batches:
            for ids in own.encode_all(texts):
                decoded = [own.decode(i.as_py()) for i in ids] if decode else [None] * len(ids)
                yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    own = free_name("encoded", docs.columns)
    found = docs.withColumn(own, encode(text_or_empty(docs[text_column])))
    results = {"token_ids": F.col(own)["token_ids"], "n_tokens": (F.octet_length(F.col(own)["token_ids"]) / 4).cast("long")}
    return with_results(found, results | ({"decoded": F.col(own)["decoded"]} if decode else {})).drop(own)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``n_tokens``, as ``encode_texts`` gives it; the ids stay with the workers."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(encoder(tokenizer_json).count_all(texts), pa.int64()).combine_chunks()

    return with_results(docs, {"n_tokens": count(text_or_empty(docs[text_column]))})


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` plus ``decoded``, the text of its ``token_ids``; null ids stay null."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(tokenizer_json)
        for ids in batches:
            yield pa.array([None if i.as_py() is None else own.decode(i.as_py()) for i in ids], pa.string())

    return with_results(encoded, {"decoded": decode(encoded["token_ids"])})
