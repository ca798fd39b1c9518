"""Encoding of texts with a tokenizer file, piece by piece.

A piece is a run of white space and the word after it; it ends before an ASCII
space that follows a visible sign.  The tokenizers in use split a text at least
there, so the ids of a text are those of its pieces, one after the other, and
each piece that recurs is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = re.compile(r"\s*\S+(?:[^\S \t-\r]\s*\S*)*|\s+")
#: White space other than spaces and line feeds.
RARE_SPACE = re.compile(
    "[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Pieces kept in memory; beyond that, only those in use stay.
KNOWN_PIECES = 600_000
#: Characters of texts whose words are looked up together.
TOGETHER = 4 << 20


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer without truncation and padding; one for each process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _plain(text: str) -> bool:
    """Whether every line feed and every space stands alone and, but for a
    space at the start, follows a word."""
    return not ("  " in text or " \n" in text or "\n\n" in text or "\n " in text
                or text[:1] == "\n" or RARE_SPACE.search(text))


def _latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


#: Printable stand-ins that byte-level tokenizers use for the 256 bytes.
_BYTES = {b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
_BYTES |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _BYTES)}


def _stand_ins(word: str) -> str:
    return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(_BYTES)


def _ignores_case(normalizer) -> bool:
    """Whether a normalizer makes letters small and else only composes them and
    turns white space into spaces."""
    if normalizer is None:
        return False
    state = json.loads(normalizer.__getstate__())
    steps, small = state.get("normalizers", [state]), {"type": "Lowercase"}
    others = ({"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})
    return small in steps and all(step == small or step in others for step in steps)


_LETTERS, _SIGNS = np.zeros((2, 256), bool)
_LETTERS[list(string.ascii_letters.encode())] = True
_SIGNS[list(string.punctuation.encode())] = True


def _after_letter(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 is an ASCII sign right after a Latin letter."""
    letter = _LETTERS[data]
    # From U+00C0 to U+023F all are letters but the signs for times and division.
    # U+0130 is left out too, since its small form ends in a mark.
    lead, last = data[:-1], data[1:]
    letter[1:] |= ((lead >= 0xC3) & (lead <= 0xC8)
                   & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
                   & ~((lead == 0xC4) & (last == 0xB0)))
    return np.append(False, letter[:-1]) & _SIGNS[data]


class PieceEncoder:
    """Ids of texts, as 32-bit numbers in bytes.

    Texts are split into words, and the signs after a word, many texts at once.
    Words of Latin letters go straight to the tokenizer's model if the tokenizer
    takes such words whole, in small letters if it ignores case.  All else goes
    through the whole tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content.encode("utf-8").lower()
                        for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.ignores_case = _ignores_case(self.normalizer)
        self.lead = self._lead()

    def _lead(self) -> str | None:
        """What the tokenizer puts before a word that follows a space; None if
        it does not take words of Latin letters whole, apart from signs."""
        splitter = self.tokenizer.pre_tokenizer
        found = [w for w, _ in splitter.pre_tokenize_str(" ab \u00e9Zz's,")] if splitter else []
        for lead in ("", _BYTES[32]):
            if found == [lead + "ab", lead + _stand_ins("\u00e9Zz"), "'s", ","]:
                return lead
        return None

    def _encode_new(self, new: list[str]) -> None:
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for piece, encoding in zip(part, found):
                self.known[piece] = array("I", encoding.ids).tobytes()

    def _new(self, pieces: list[str]) -> list[str]:
        """Pieces without known ids.  If there is no room for them, only the
        others of ``pieces`` stay in the store."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        return new

    def _whole_word(self, word: str) -> bytes:
        """Ids of a word of Latin letters in normal form that follows a space."""
        tokens = self.model.tokenize(self.lead + _stand_ins(word))
        return array("I", [t.id for t in tokens]).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encode different words, each with the space before it, and signs."""
        other, rest = [], []
        for word in self._new(words):
            bare = word[1:]
            if self.lead is None or word[0] != " " or not _latin(bare):
                rest.append(word)
            elif self.normalizer is None or self.ignores_case and bare.isascii():
                self.known[word] = self._whole_word(bare)
            else:
                other.append(word)
        if other:
            for word, form in zip(other, self.normalizer.normalize_str("".join(other)).split(" ")[1:],
                                  strict=True):
                if _latin(form):
                    self.known[word] = self._whole_word(form)
                else:
                    rest.append(word)
        self._encode_new(rest)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  A word that recurs in them is looked up once."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > TOGETHER:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group) if group else out

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        out, plain = [b""] * len(texts), {}
        for i, text in enumerate(texts):
            data = text.encode("utf-8")
            small = data.lower()
            if _plain(text) and not any(token in small for token in self.special):
                plain[i] = data
            else:
                out[i] = self._encode_pieces(text)
        if any(plain.values()):
            for i, ids in zip(plain, self._encode_plain(list(plain.values()))):
                out[i] = ids
        return out

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Words and signs of all texts, and where each text begins and ends
        among them."""
        joined = b"".join(texts)
        if self.lead == "":  # where a space leaves no trace, a line feed leaves none either
            joined = joined.replace(b"\n", b" ")
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        begins = (data == 32) | (data == 10)
        if self.lead is not None:
            begins |= _after_letter(data)
        begins[ends[ends < len(data)]] = True
        places = np.append(np.flatnonzero(begins), len(data))
        if self.ignores_case:
            small = np.frombuffer(joined.lower(), np.uint8)
            # A capital letter may compose with a mark otherwise than a small one;
            # marks begin at U+0300.
            marked = np.zeros(len(places) - 1, bool)
            marked[np.searchsorted(places, np.flatnonzero(data >= 0xCC), "right") - 1] = True
            data = np.where(np.repeat(marked, np.diff(places)), data, small) if marked.any() else small
        words = pa.LargeStringArray.from_buffers(
            len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))
        return words, np.searchsorted(places, ends)

    def _encode_plain(self, texts: list[bytes]) -> list[bytes]:
        split, ends = self._split(texts)
        coded = split.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_words(words)
        ids = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        found = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)) // 4,
                                              np.frombuffer(b"".join(ids), "<u4"))
        data = found.take(coded.indices).flatten().to_numpy().tobytes()
        ends = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))[ends].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_pieces(self, text: str) -> bytes:
        """Ids of any text, from those of its pieces."""
        pieces = PIECE.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            self._encode_new(self._new(list(dict.fromkeys(pieces))))
            return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a tokenizer file."""
    return PieceEncoder(path)
