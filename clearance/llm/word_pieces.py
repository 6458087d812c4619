"""Splitting text for the word-level byte-pair vocabulary, with memory of what was seen before.

The vocabulary lower-cases its input and never merges across white space or between letters, digits and other signs.
A text can therefore be taken apart at white space, and each distinct chunk handled once per Python worker. Chunks of
ASCII and Western European letters are split further into pieces by a plain pattern; anything else (combining marks,
other scripts, special token strings, underscores) is left to the tokenizer library as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa

PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿ]+|[0-9]|[^a-zà-öø-ÿ0-9]+")
PLAIN = re.compile(r"[!-^`-~À-ÖØ-Þà-öø-ÿ]+")
#: Entries kept by one memory; it is emptied when full.
MEMORY = 500_000


def is_plain(chunk: str) -> bool:
    """Whether the pattern can tell the pieces of a chunk without white space; else only the tokenizer library can."""
    return PLAIN.fullmatch(chunk) is not None and "<|" not in chunk


def plain_pieces(chunk: str) -> list[str] | None:
    """The pieces of a chunk without white space, or None if only the tokenizer library can tell."""
    return PIECE.findall(chunk.lower()) if is_plain(chunk) else None


def _byte_kinds() -> np.ndarray:
    """Kind of every byte. ODD ones leave their chunk to the tokenizer library."""
    kinds = np.full(256, ODD, np.uint8)
    kinds[0x21:0x7F] = SIGN
    kinds[ord("_")] = ODD
    kinds[list(b" \t\n\r\v\f")] = SPACE
    kinds[list(b"0123456789")] = DIGIT
    kinds[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), LATIN]] = LETTER
    return kinds


SPACE, LETTER, DIGIT, SIGN, ODD = range(5)
#: First of the two bytes of Western European letters, and the second ones that make signs instead.
LATIN, LATIN_SIGNS = 0xC3, (0x97, 0xB7)
KINDS = _byte_kinds()


def text_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts one after the other, and how many there are up to the end of each text.

    Pieces are in lower case. A chunk that only the tokenizer library can take apart is one piece and stays as it is.
    Takes about twenty bytes of memory per byte of text.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.full(size + 3, ord(" "), np.uint8)  # so that three bytes can be looked at from anywhere
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kinds, lower = KINDS[data], data + 32 * ((data >= ord("A")) & (data <= ord("Z"))).astype(np.uint8)
    second = np.flatnonzero(data == LATIN) + 1
    kinds[second] = np.where(np.isin(data[second], LATIN_SIGNS), ODD, LETTER)
    lower[second] += 32 * (data[second] < 0x9F).astype(np.uint8)

    inside = kinds != SPACE
    new_chunk, new_piece = inside.copy(), inside.copy()
    new_chunk[1:] &= ~inside[:-1]
    new_piece[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    new_chunk[bounds[:-1]] = new_piece[bounds[:-1]] = inside[bounds[:-1]]
    _join_contractions(lower, kinds, new_chunk, new_piece)
    kinds[:-1][(data[:-1] == ord("<")) & (data[1:] == ord("|")) & ~new_chunk[1:]] = ODD  # may begin a special token

    starts = np.flatnonzero(new_piece)
    odd = np.flatnonzero(kinds == ODD)
    if len(odd):
        chunks = np.flatnonzero(new_chunk)
        whole = np.zeros(len(chunks), bool)
        whole[np.searchsorted(chunks, odd, "right") - 1] = True
        first = new_chunk[starts]
        starts = starts[first | ~whole[np.cumsum(first) - 1]]
        sizes = np.diff(chunks, prepend=0, append=len(data))
        as_is = np.repeat(np.concatenate([[False], whole]), sizes)
        lower[as_is] = data[as_is]
    places = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(places[starts] - 1, places[-1]).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(lower[inside]))
    return pieces, np.searchsorted(starts, bounds[1:])


def _join_contractions(lower: np.ndarray, kinds: np.ndarray, new_chunk: np.ndarray, new_piece: np.ndarray) -> None:
    """Let endings such as 's and 'll be pieces of their own, together with the apostrophe."""
    at = np.flatnonzero(new_piece & (lower == ord("'")))
    at = at[(kinds[at + 1] == LETTER) & ~new_chunk[at + 1]]
    after, then = lower[at + 1], lower[at + 2]
    long = ((after == ord("r")) | (after == ord("v"))) & (then == ord("e")) | (after == ord("l")) & (then == ord("l"))
    long &= ~new_chunk[at + 2]
    short = np.isin(after, list(b"stmd"))
    new_piece[at[long | short] + 1] = False
    for ends in (at[short] + 2, at[long] + 3):
        new_piece[ends] = kinds[ends] != SPACE


class Memory(dict):
    """A dict that computes missing values by ``make``, for many keys at once, and is emptied at MEMORY entries.

    No value is None.
    """

    def __init__(self, make):
        super().__init__()
        self.make = make

    def of(self, keys: Collection) -> list:
        """The values of all keys, which are held afterwards, whatever else is forgotten for them."""
        keys = list(keys)
        values = list(map(self.get, keys))
        gaps = [i for i, value in enumerate(values) if value is None]
        if gaps:
            missing = list({keys[i] for i in gaps})
            made = dict(zip(missing, self.make(missing), strict=True))
            if len(self) + len(made) > MEMORY:
                self.clear()
                self.update((k, v) for k, v in zip(keys, values, strict=True) if v is not None)
            self.update(made)
            for i in gaps:
                values[i] = made[keys[i]]
        return values
