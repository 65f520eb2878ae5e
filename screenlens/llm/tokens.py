"""Fast exact tokenization of whole texts inside tasks.

A byte-level BPE tokenizer first splits a text into words and then merges
within each word.  A split always falls where white space follows a visible
character, so texts are cut at such spaces, each distinct piece is encoded once
by the tokenizers library, and the ids are put together again.  They are the
ids of the whole text, found several times faster, since words repeat.
"""

from __future__ import annotations

import contextlib
import ctypes
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose pieces are encoded together; one longer text is one part.
PART_BYTES = 4_000_000
#: Pieces handed to the library at once.
PIECES = 20_000
#: Bytes of pieces and their ids that an encoder remembers, and of the longest piece among them.
REMEMBERED_BYTES = 32_000_000
LONGEST = 64
#: Marks the cuts; no UTF-8 text holds this byte.
CUT = b"\xff"
#: A space before more white space: only texts with one can have a cut in the wrong place.
SPACES = r"[ ][\s\x{1c}-\x{1f}\x{85}\p{Z}]"
#: White space other than a space, line end, return or tab, before a space.
RARE_SPACES = r"[\x{0b}\x{0c}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ ]"
#: A piece that can be encoded together with others like it: it begins with a space and ends with none.
PLAIN = r"(?s)^[ ].*[^\s\x{1c}-\x{1f}\x{85}\p{Z}]$"


def default_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    The file must hold a byte-level BPE tokenizer.  As the library does by
    default, the string of a special token within a text gives that token's id;
    no special token is added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab()  # one character for each byte, but for added tokens
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = added.get(i, len(token))
        self._forget()

    @classmethod
    def shared(cls, path: str) -> TokenEncoder:
        """The encoder that this process keeps for the file, with the pieces it remembers.

        It is held by the tokenizers library's module, which outlasts a task;
        this module is sent along with each task anew.
        """
        import tokenizers

        kept = tokenizers.__dict__.setdefault("_encoders_by_path", {})
        if path not in kept:
            kept[path] = cls(path)
        return kept[path]

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text begins and the last ends.

        NULL counts as empty.
        """
        lists = pc.split_pattern(self._cut(texts.fill_null("")), CUT)
        coded = lists.flatten().dictionary_encode()
        places, ids, ends = self._learn(coded.dictionary)
        codes = places[coded.indices.to_numpy()]
        starts, lengths = ends[codes], np.diff(ends)[codes]
        stops = np.concatenate(([0], np.cumsum(lengths)))
        last = stops[lists.offsets.to_numpy() - lists.offsets[0].as_py()] + np.arange(len(texts) + 1)
        out = np.full(last[-1], end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[last[1:] - 1] = False
        found = np.empty(stops[-1], np.uint32)
        for low in range(0, len(codes), PIECES):  # in steps, so the places of all ids are never held at once
            high = min(low + PIECES, len(codes))
            shift = np.repeat(starts[low:high] - stops[low:high], lengths[low:high])
            found[stops[low] : stops[high]] = ids[np.arange(stops[low], stops[high]) + shift]
        out[own] = found
        return out, last

    @staticmethod
    def _cut(texts: pa.Array) -> pa.Array:
        """The texts in bytes, with ``CUT`` between their pieces."""
        raw = pc.replace_substring(texts.cast(pa.binary()), b" ", CUT + b" ")
        spaced = pc.match_substring_regex(texts, SPACES)
        if pc.any(spaced).as_py():
            own = texts.filter(spaced)
            fewer = raw.filter(spaced)
            for space in (b" ", b"\n", b"\r", b"\t"):  # no cut within white space
                fewer = pc.replace_substring(fewer, space + CUT, space)
            fewer = pc.if_else(pc.match_substring_regex(own, RARE_SPACES), own.cast(pa.binary()), fewer)
            raw = pc.replace_with_mask(raw, spaced, fewer)
        return raw

    def _learn(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the pieces not known yet; where each piece is among all, with the ids of all and their ends.

        Long pieces are seldom seen again and not remembered.
        """
        if self.known.nbytes + self.ids.nbytes + self.ends.nbytes > REMEMBERED_BYTES:
            self._forget()
        places = pc.index_in(pieces, self.known)
        new = pieces.filter(places.is_null())
        new_ids, new_ends = self._encode_pieces(new)
        ids, ends = np.concatenate((self.ids, new_ids)), np.concatenate((self.ends, self.ends[-1] + new_ends[1:]))
        out = places.fill_null(0).to_numpy().astype(np.int64)
        out[places.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))
        short = pc.less_equal(pc.binary_length(new), LONGEST).to_numpy(zero_copy_only=False)
        if short.all():
            self.ids, self.ends = ids, ends
        else:
            lengths = np.diff(new_ends)
            self.ids = np.concatenate((self.ids, new_ids[np.repeat(short, lengths)]))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths[short])))
            new = new.filter(pa.array(short))
        self.known = pa.concat_arrays([self.known, new])
        return out, ids, ends

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and where each begins and the last ends."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for at in range(0, len(pieces), PIECES):
            part = pieces[at : at + PIECES].cast(pa.string())
            plain = pc.match_substring_regex(part, PLAIN).to_numpy(zero_copy_only=False)
            together = self._encode_together(part.filter(pa.array(plain)))
            if together is None:
                plain, together = np.zeros(len(part), bool), (ids[0], ids[0])
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
            length = np.empty(len(part), np.int64)
            length[plain], length[~plain] = together[1], np.fromiter(map(len, found), np.int64, len(found))
            own = np.repeat(plain, length)
            out = np.empty(len(own), np.uint32)
            out[own], out[~own] = together[0], np.fromiter(chain.from_iterable(found), np.uint32)
            lengths.append(length)
            ids.append(out)
        return np.concatenate(ids), np.cumsum(np.concatenate(lengths))

    def _encode_together(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and their number for each of many plain pieces, encoded as one text.

        A token's bytes tell which piece it is from.  None if a token reaches over the end of a piece.
        """
        found = self.tokenizer.encode_batch_fast(["".join(pieces.to_pylist())], add_special_tokens=False)[0].ids
        ids = np.array(found, np.uint32)
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64)
        reached = np.cumsum(self.sizes[ids])
        last = np.searchsorted(reached, ends)
        if len(ends) and (last[-1] >= len(ids) or (reached[last] != ends).any()):
            return None
        return ids, np.diff(last + 1, prepend=0)


def parts(batch: pa.RecordBatch, text: int = 1, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // size
    bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    for low, high in zip(bounds, bounds[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def text_parts(batches: Iterator[pa.RecordBatch], text: int = 0, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The ``parts`` of all batches of a task; then memory that is free goes back to the machine.

    A worker process waits for its next task, and all share one machine's memory.
    """
    for batch in batches:
        yield from parts(batch, text, size)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the operating system, where its C library can."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)
