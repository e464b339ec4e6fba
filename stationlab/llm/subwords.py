"""Sampled SentencePiece segmentation with lossless decoding.

Texts are cut into pieces of a SentencePiece model at random, each cut with
its probability under the model. Forward filtering sums the probabilities of
all cuts up to every character of a word; backward sampling then draws pieces
from its end, for all words of many texts at once. Pieces never cross words,
so the sums are made once per distinct word. Draws depend only on the seed,
the row's key and the text, so a row is cut alike on every run and in every
partition.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.llm.workers import each, held

SPACE = "▁"
# Exponent of the piece probabilities, up to 2: 0 makes all pieces alike, larger values favour frequent pieces.
SHARPNESS = 1.0
# Distinct words whose sums a worker holds before it starts anew.
REMEMBERED_WORDS = 200_000
# Characters of text that are cut together; a longer text is cut alone.
BLOCK_CHARS = 1 << 20
# Probability of spelling a character that no piece covers in bytes.
_BYTES_WEIGHT = 1e-9
# Draws and probabilities are whole multiples of 2 ** -32, so that equal draws decide alike in every worker.
_BITS = 32
# Stands between words; half of a surrogate pair is in no text and no piece.
_BREAK = "\ud800"

# A space mark with the letters after it, or what stands between letters; longer runs are cut.
_WORDS = re.compile(f"{SPACE}?[^\\W\\d_]{{1,32}}|{SPACE}?[\\W\\d_]{{1,8}}?(?=[^\\W\\d_]|{SPACE}|\\Z)|{SPACE}?[\\W\\d_]{{1,8}}|{SPACE}")
# Spaces become the model's space mark, and a mark in the text takes the freed space.
_SWAP = str.maketrans({" ": SPACE, SPACE: " "})


def _swapped(text: str) -> str:
    return text.translate(_SWAP) if SPACE in text else text.replace(" ", SPACE)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


class PieceDecoder:
    """Turns piece ids of one model back into text."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [b""] * model.get_piece_size()
        for i in range(len(pieces)):
            if model.is_byte(i):
                pieces[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        self.content = pa.array(pieces, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids; without the space that every encoded text begins with."""
        pieces = self.content.take(ids.values)
        _, ends, content = pieces.buffers()
        ends = np.frombuffer(ends, np.int32, len(pieces) + 1)[ids.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), content])
        texts = pc.binary_replace_slice(pc.if_else(ids.is_null(), None, joined), 0, 1, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([None if t is None else t.decode("utf-8", "replace") for t in each(texts)], pa.string())


class PieceSampler:
    """Draws segmentations of texts under one model."""

    def __init__(self, model_file: str, sharpness: float):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no piece for every byte, so it cannot encode all texts")
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        ranked = sorted((i for i in ids if i not in special), key=lambda i: (-model.get_score(i), i))
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        # A symbol is a piece id, or the number of pieces plus the code point of a character spelled in bytes.
        self.n_pieces = len(ids)
        self.lengths = np.ones(self.n_pieces + 0x110000, np.int32)
        self.weights = np.full(len(self.lengths), _BYTES_WEIGHT)
        self.covered = np.zeros(0x110000, bool)
        self.covered[ord(_BREAK)] = True
        # Models built by merging only rank their pieces; frequency falls about as 1 / rank.
        self.pieces = Automaton()
        for rank, i in enumerate(ranked):
            piece = model.id_to_piece(i)
            self.pieces.add_word(piece, i)
            self.lengths[i], self.weights[i] = len(piece), (rank + 10.0) ** -sharpness
            if len(piece) == 1:
                self.covered[ord(piece)] = True
        self.pieces.make_automaton()
        self.decoder = PieceDecoder(model_file)
        self.content = self.decoder.content
        self._forget()

    def _forget(self) -> None:
        self.last_place: dict[str, int] = {}
        self.places = 0
        self.drawable = 0
        self.limits, self.symbols = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int32)

    def _filter_forward(self, words: list[str]) -> None:
        """Add words to the tables of draws.

        Each character of a word has a place, and each place the symbols that
        may end there. A symbol is drawn if the place and the draw, read as
        one number, are below its limit and not below the one before.
        """
        joined = _BREAK + _BREAK.join(words)
        codes = _code_points(joined)
        found = np.fromiter(chain.from_iterable(self.pieces.iter(joined)), np.int64).reshape(-1, 2)
        bare = np.flatnonzero(~self.covered[codes])
        ends = np.concatenate([found[:, 0], bare])
        spelled = _code_points("".join(map(joined.__getitem__, bare)).translate(_SWAP))
        symbols = np.concatenate([found[:, 1], self.n_pieces + spelled])
        order = np.argsort(ends, kind="stable")
        ends, symbols = ends[order], symbols[order]
        starts, weights = ends - self.lengths[symbols], self.weights[symbols]

        breaks = np.flatnonzero(codes == ord(_BREAK))
        depth = np.arange(len(codes)) - np.repeat(breaks, np.diff(breaks, append=len(codes)))
        total = (depth == 0).astype(float)
        by_depth = np.argsort(depth[ends], kind="stable")
        for at in np.split(by_depth, np.cumsum(np.bincount(depth[ends]))[:-1]):
            np.add.at(total, ends[at], total[starts[at]] * weights[at])

        shares = np.cumsum((total[starts] * weights / total[ends] * (1 << _BITS)).astype(np.int64))
        last = np.append(ends[1:] != ends[:-1], True)
        before = np.concatenate([[0], shares[last][:-1]])
        within = shares - np.repeat(before, np.diff(np.flatnonzero(last), prepend=-1))
        limits = ((ends + self.places) << _BITS) + np.where(last, 1 << _BITS, within)
        end = self.drawable + len(limits)
        if end > len(self.limits):
            self.limits, self.symbols = (np.resize(table, 2 * end) for table in (self.limits, self.symbols))
        self.limits[self.drawable : end], self.symbols[self.drawable : end] = limits, symbols
        self.drawable = end
        self.last_place.update(zip(words, (np.append(breaks[1:], len(codes)) - 1 + self.places).tolist()))
        self.places += len(codes)

    def encode(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of one sampled segmentation per text, end to end, and how many each text has; an empty one has none."""
        split = [_WORDS.findall(SPACE + _swapped(text)) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        distinct = set(words)
        new = distinct.difference(self.last_place)
        if len(self.last_place) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = distinct
        if new:
            self._filter_forward(list(new))

        # The draw for a piece belongs to the character that it ends with, so it does not depend on other texts.
        chars = [len(text) + 1 if text else 0 for text in texts]
        draws = np.concatenate([np.random.Generator(np.random.PCG64(k)).random(n) for k, n in zip(keys, chars)])
        draws = (draws * (1 << _BITS)).astype(np.int64)
        place = np.fromiter(map(self.last_place.__getitem__, words), np.int64, len(words))
        left = np.fromiter(map(len, words), np.int64, len(words))
        # In the order of the tables, which makes looking draws up several times faster.
        order = np.argsort(place)
        place, left, char = place[order], left[order], (np.cumsum(left) - 1)[order]
        drawn, limits = np.full(len(draws), -1, np.int32), self.limits[: self.drawable]
        while len(char):
            symbol = self.symbols[np.searchsorted(limits, (place << _BITS) + draws[char], "right")]
            drawn[char] = symbol
            length = self.lengths[symbol]
            left = left - length
            more = left > 0
            place, char, left = (place - length)[more], (char - length)[more], left[more]
        return self._spelled(drawn, np.cumsum(chars))

    def _spelled(self, drawn: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the symbols drawn (-1: none), and how many each text has; texts end after the given symbols."""
        point = drawn - self.n_pieces
        sizes = (drawn >= 0).astype(np.int64) + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)
        ids, bare = np.repeat(drawn, sizes), point[point >= 0]
        if len(bare):
            spelled = np.frombuffer(bare.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            ids[ids >= self.n_pieces] = self.byte_ids[spelled]
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[text_ends], prepend=0)


def _blocks(texts: pa.Array, keys: pa.Array, seed: int):
    """Texts and the seeds of their draws, in blocks of about BLOCK_CHARS characters; a null text counts as empty."""
    block, seeds, chars = [], [], 0
    for text, key in zip(each(texts), each(keys)):
        block.append(text or "")
        seeds.append(xxhash.xxh64_intdigest(f"{seed}:{key}"))
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block, seeds
            block, seeds, chars = [], [], 0
    yield block, seeds


def segment(text: Column, key: Column, model_file: str, seed: int = 0, sharpness: float = SHARPNESS) -> Column:
    """``ids``, a sampled segmentation of ``text`` drawn by ``seed`` and the row's ``key``, and ``lossless``, whether it decodes to the very text.

    Rows with equal keys and texts get equal pieces. A null text gives null
    ids, an empty one no pieces; a null key counts as a key of its own. The
    model must have a piece for every byte.
    """

    @F.arrow_udf("struct<ids:array<int>,lossless:boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        sampler = held(PieceSampler, model_file, sharpness)
        found, lossless = [], []
        for block, seeds in _blocks(texts, keys, seed):
            ids, counts = sampler.encode(block, seeds)
            found.append(pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()).astype(np.int32)), pa.array(ids)))
            lossless += map(str.__eq__, block, each(sampler.decoder.decode(found[-1])))
        rows = pa.concat_arrays(found)
        rows = pa.ListArray.from_arrays(rows.offsets, rows.values, mask=texts.is_null())
        return pa.StructArray.from_arrays([rows, pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    # Taken as nondeterministic, so that several uses of the pieces don't sample them several times.
    return encode.asNondeterministic()(text, key.cast("string"))


def sample_pieces(text: Column, key: Column, model_file: str, seed: int = 0, sharpness: float = SHARPNESS) -> Column:
    """The piece ids alone that ``segment`` draws."""
    return segment(text, key, model_file, seed, sharpness)["ids"]


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; the inverse of every segmentation. Null gives null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return held(PieceDecoder, model_file).decode(rows)

    return decode(ids)
