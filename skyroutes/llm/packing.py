"""Best-fit packing of tokenised documents into sequences, repacked until a bound certifies it.

Documents are tokenised where they lie and only lengths move.  Each partition
packs its pieces by best-fit decreasing and compares the number of sequences
with a lower bound from dual-feasible functions.  Where both agree, no packing
of those pieces is better and the partition is done.  The others keep their
full sequences, hand the pieces of the ones with gaps to each other, and pack
again in fewer partitions.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroutes.llm.text import prepare_workers, slices
from skyroutes.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Pieces that one task packs at a time.
GROUP_PIECES = 25_000
#: A sequence with at most this share of its tokens free keeps its pieces when others are exchanged.
FULL_ENOUGH = 1 / 64
MAX_ROUNDS = 20
_CACHED_WORDS = 1_000_000

_PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PUNCTUATION = string.punctuation.encode()


class WordIds(dict):
    """Token ids of words between white space, as bytes; filled as words turn up.

    Tokenizers here never join text across white space, so a text's ids are
    its words' ids in turn.  Words are looked up in lower case if the
    tokenizer ignores case anyway.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        folds = self._encode("ABCxyz") == self._encode("abcXYZ")
        self.fold = _LOWER if folds else None
        ends = [*string.punctuation, ".***", '").']
        self.detach = all(self._encode(f"ab{end}") == self._encode("ab") + self._encode(end) for end in ends)

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _stem(self, word: bytes) -> bytes:
        """``word`` without the punctuation after its last letter or digit, if the tokenizer cuts there anyway."""
        stem = word.rstrip(_PUNCTUATION) if self.detach else word
        if len(stem) == len(word) or stem[-1:].isalnum() or (stem[-1:] > b"\x7f" and stem.decode()[-1].isalnum()):
            return stem
        return word

    def _learn_letters(self, words: list[bytes]) -> None:
        """Look up words of letters only, which the tokenizer numbers as they come."""
        found = self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False)
        ids, word = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids)
        cuts = [0, *(4 * (np.flatnonzero(np.diff(word)) + 1)).tolist(), len(ids)]
        if len(cuts) == len(words) + 1:
            self.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def learn(self, words: set[bytes]) -> None:
        """Look up words that are not known yet; plain letter words go to the tokenizer together."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        stems = {w: self._stem(w) for w in words if w not in self}
        letters = [s for s in {*stems.values()} if s not in self and s.decode().isalpha()]
        for at in range(0, len(letters), 1000):
            self._learn_letters(letters[at : at + 1000])
        for word, stem in stems.items():
            if stem not in self:
                self[stem] = self._encode(stem.decode())
            if len(word) > len(stem):
                end = word[len(stem) :]
                if end not in self:
                    self[end] = self._encode(end.decode())
                self[word] = self[stem] + self[end]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [(t or "").encode() for t in texts]
        split = [(t.translate(self.fold) if self.fold else t).split() for t in split]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.__getitem__, words))


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: its ids and the end token, cut every ``size`` tokens.

    ``tokenizer`` is the path of a definition file on the calling machine.  A
    null or empty text is one piece holding only the end token.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        # Each Python worker fills its own copy, and drops it once it runs tasks that do not need it.
        sent = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = sent.value
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for part in slices(batches):
            rows, lengths, sums = [], [], []
            for i, ids in enumerate(known.encode(part.column("text").to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    rows.append((i, at // (4 * size), at // 4))
                    lengths.append(min(len(ids) - at, 4 * size) // 4)
                    sums.append(zlib.crc32(ids[at : at + 4 * size]))
            row, piece, start = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, lengths, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def sequences_needed(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For a threshold k, count pieces over ``size - k`` as whole sequences and
    ignore those under k.  This map is dual feasible: what fits into one
    sequence never sums to more than one.  The bound is the best over all k.
    """
    count = np.bincount(lengths, minlength=size + 1)
    tokens = np.cumsum(count * np.arange(size + 1))
    number = np.cumsum(count)
    k = np.arange(size // 2 + 1)
    below = np.concatenate([[0], tokens])[k]
    mapped = (number[-1] - number[size - k]) * size + tokens[size - k] - below
    return int(-(-mapped.max() // size)) if len(lengths) else 0


def best_fit_decreasing(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of each piece: longest first, each into the fullest bin that still takes it."""
    free: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set while a bin has r tokens free
    out = np.empty(len(lengths), np.int64)
    bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, bins = size, bins, bins + 1
        out[i] = chosen
        left = room - need
        if left:
            free[left].append(chosen)
            open_rooms |= 1 << left
    return out


def _packer(size: int, keep_all: bool, mark: int):
    """The function that packs one group of pieces in round ``mark``."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return _pack_group(rows, size, keep_all, mark)

    return pack


def _pack_group(rows: pd.DataFrame, size: int, keep_all: bool, mark: int) -> pd.DataFrame:
    rows = rows.sort_values(["length", "ids_crc32", "doc_id", "piece"], ascending=[False, True, True, True], ignore_index=True)
    lengths = rows["length"].to_numpy()
    bins = best_fit_decreasing(lengths, size)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    opens = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offset = np.empty(len(rows), np.int64)
    offset[order] = before - np.repeat(before[opens], np.diff(np.append(opens, len(rows))))
    used = np.bincount(bins, weights=lengths)
    certified = len(used) == sequences_needed(lengths, size)
    group = int(rows["part"].iloc[0])
    return rows.assign(
        sequence_id=(mark << 58) + (group << 24) + bins,
        offset=offset,
        settled=keep_all or certified | (used[bins] >= size * (1 - FULL_ENOUGH)),
    )


def pack_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece into a sequence of at most ``size`` tokens, in few sequences.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other from 0 without gaps.  Repeated rows are pieces of their own, ties are
    broken by content, and an empty input gives an empty result.
    """
    prepare_workers(pieces.sparkSession)
    rest = materialize(pieces, "pieces")
    count = rest.count()
    done: list[DataFrame] = []
    groups = -(-count // group_pieces)
    for number in range(MAX_ROUNDS):
        last = groups <= 1 or number == MAX_ROUNDS - 1
        spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)), F.lit(max(groups, 1))).alias("part")
        packed = rest.select("*", spread).groupBy("part").applyInPandas(
            _packer(size, last, number),
            f"{_PIECES.format(id=pieces.schema['doc_id'].dataType.simpleString())}, part long, sequence_id long, offset long, settled boolean",
        )
        packed = materialize(packed, "packed").drop("part")
        done.append(packed.where("settled").drop("settled"))
        if last:
            break
        rest = packed.where("not settled").drop("settled", "sequence_id", "offset")
        left = rest.count()
        if not left:
            break
        groups = min(groups - 1, -(-left // group_pieces))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
