"""Token ids of whole texts, with each distinct piece encoded once.

Byte-level BPE never joins a blank that a non-blank follows to what stands
before it, nor a single line break between two visible characters, so a text can be
cut in front of these and the ids of its pieces strung together. Real texts
repeat their pieces; a bounded table of known pieces then saves nearly all of
the encoding work. Texts with runs of blanks, where the cut would not be safe,
are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np

TOKEN_BYTES = 4
# So many new pieces are encoded as one text.
STRUNG = 1000
# Longer pieces are not kept, so texts without blanks can't fill the memory of a worker.
LONGEST_KEPT = 40
# The first character after the Latin letters that all versions of Unicode agree on.
LATIN_END = "\u0220"
# How byte-level vocabularies write a blank and a line break.
OPENING = ("\u0120", "\u010a")
LINE_BREAK = re.compile(r"\n(?=[\w!-~])(?<=[\w!-~]\n)")
# Signs that never share a token with letters before them. An apostrophe may.
SIGNS = ".,;:!?#*$%&|<>()"


def cut(text: str) -> list[str]:
    """The pieces of a text, without the blanks before them.

    The first has a blank of its own, and pieces after a line break begin with it. A text with a blank before a line
    break is not cut: it gives one empty piece, which stands for a text to encode whole.
    """
    if " \n" in text:
        return [""]
    pieces = LINE_BREAK.sub(" \n", text).split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids through ``encode``, which maps texts to lists of ids.

    ``opens`` tells for each id whether its token begins with a blank or a line break. It lets new pieces be encoded
    many at a time.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        opens: np.ndarray | None = None,
        max_pieces: int = 1_200_000,
    ):
        self.encode = encode
        self.opens = opens
        self.max_pieces = max_pieces
        # Ids of pieces as ``cut`` returns them.
        self.known: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.encode(texts)]

    def _ids_strung(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose only blank or line break is their first character: strung together, then cut there."""
        if self.opens is None:
            return self._ids(texts)
        groups, out = [texts[i : i + STRUNG] for i in range(0, len(texts), STRUNG)], []
        for group, ids in zip(groups, self._ids(["".join(g) for g in groups])):
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * TOKEN_BYTES
            if len(starts) == len(group):
                out += [ids[a:b] for a, b in pairwise([*starts.tolist(), len(ids)])]
            else:
                out += self._ids(group)
        return out

    def _learn(self, texts: list[list[str]]) -> set[str]:
        """Encode the pieces that are not known yet, and return them. None marks one before which a cut may be wrong."""
        if len(self.known) > self.max_pieces:
            self.known = {}
        fresh = set().union(*texts).difference(self.known)  # looks up the new texts' pieces, not all known ones
        self.known.update(dict.fromkeys(fresh))
        alone, strung, ended = {}, {}, []
        for piece in fresh:
            word = piece.rstrip(SIGNS)
            letters = word[1:] if word[:1] == "\n" else word
            if len(word) < len(piece) and letters.isalpha() and (letters.isascii() or max(letters) < LATIN_END):
                ended.append((piece, word, piece[len(word) :]))
                if self.known.get(word) is None:
                    strung[word] = word if word[0] == "\n" else f" {word}"
            elif piece[:1] == " ":
                alone[piece] = piece[1:]
            elif piece[:1] == "\n" or piece and not piece[0].isspace():
                (alone if "\n" in piece[1:] else strung)[piece] = piece if piece[0] == "\n" else f" {piece}"
        self.known.update(zip(alone, self._ids(list(alone.values()))))
        self.known.update(zip(strung, self._ids_strung(list(strung.values()))))
        signs = list({after for _, _, after in ended})
        ids = dict(zip(signs, self._ids(signs)))
        self.known.update((piece, self.known[word] + ids[after]) for piece, word, after in ended)
        return fresh | strung.keys()

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces = [cut(text) for text in texts]
        fresh = self._learn(pieces)
        out, whole = [], []
        for i, own in enumerate(pieces):
            found = list(map(self.known.__getitem__, own))
            if None in found:
                whole.append(i)
                found = []
            out.append(b"".join(found))
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        for piece in fresh:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return out


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> PieceEncoder:
    """An encoder backed by the tokenizers library, kept for the life of a Python worker.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core; the library would start more threads
    tokenizer = Tokenizer.from_str(vocabulary)
    opens = np.array([(tokenizer.id_to_token(i) or "").startswith(OPENING) for i in range(tokenizer.get_vocab_size())])
    return PieceEncoder(
        lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), opens
    )
