"""Byte-level BPE tokenizers, with texts split into pieces before the library merges bytes.

Such a tokenizer first cuts a text into pieces (a run of letters, digits, signs or white
space) and then merges each piece's bytes on its own. Here whole batches of texts are cut at
once, so equal pieces are found together and merged only once.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters of texts that are split at once, about.
GROUP_CHARS = 8 << 20
#: Marks where a piece ends; no character of any text.
STOP = "￿"
_WHITE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: The last white space before a character goes with that character, if it is a space.
_LAST_WHITE = rf"([{_WHITE}]+)([{_WHITE}][^{_WHITE}])"
_PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\pL+| ?\pN+| ?[^{_WHITE}\pL\pN\x{{ffff}}]+|[{_WHITE}]+"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """The pieces of each text in order, with empty strings between some of them."""
    parted = pc.replace_substring_regex(texts, _LAST_WHITE, rf"\1{STOP}\2")
    return pc.split_pattern(pc.replace_substring_regex(parted, _PIECE, rf"\0{STOP}"), STOP)


class SplitTexts:
    """Some texts as numbers of their different `pieces`: those of text i are numbers[starts[i] : starts[i + 1]]."""

    def __init__(self, texts: list[str]) -> None:
        split = split_pieces(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        self.pieces: list[str] = coded.dictionary.to_pylist()
        self.numbers: pa.Array = coded.indices
        self.starts: np.ndarray = split.offsets.to_numpy()


class ByteLevelTokenizer:
    """A byte-level tokenizer that changes no text before splitting it; others are refused."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        splitter = json.loads(self.library.to_str())["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or self.library.normalizer is not None:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self._own_strings = [STOP, *(token.content for token in self.library.get_added_tokens_decoder().values())]
        self._space = self._as_bytes("\u00a0 ")[-1]
        self._alike: set[str] = set()
        self._unlike: set[str] = set()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them by default."""
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encoded]

    def merge(self, pieces: list[str]) -> dict[str, bytes]:
        """The serialized ids of single pieces, from the library's merging step alone."""
        merge, merged = self.library.model.tokenize, {}
        for piece in pieces:
            ids = [token.id for token in merge(self._as_bytes(piece))]
            merged[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return merged

    def _as_bytes(self, piece: str) -> str:
        """A piece with one character for each byte, as merging expects it."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self._space)
        return "".join(text for text, _ in self.library.pre_tokenizer.pre_tokenize_str(piece))

    def split(self, texts: list[str]) -> tuple[SplitTexts, list[int]]:
        """Texts in pieces, and the numbers of those left empty as the library splits them in its own way.

        That is so if a text holds a special token's string, which the library takes as that
        token, or a character that only one of both Unicode tables knows.
        """
        apart = {i for i, text in enumerate(texts) if any(string in text for string in self._own_strings)}
        split = SplitTexts(["" if i in apart else text for i, text in enumerate(texts)])
        unlike = self._unlike_of(set().union(*(piece for piece in split.pieces if not piece.isascii())))
        if unlike:
            apart |= {i for i, text in enumerate(texts) if not unlike.isdisjoint(text)}
            split = SplitTexts(["" if i in apart else text for i, text in enumerate(texts)])
        return split, sorted(apart)

    def _unlike_of(self, chars: set[str]) -> set[str]:
        """Those of `chars` that the library splits differently; each character is tried once."""
        for char in chars - self._alike - self._unlike:
            probe = f"a{char}{char}!1{char} x"
            spans = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(probe)]
            own = [piece for piece in split_pieces(pa.array([probe]))[0].as_py() if piece]
            (self._alike if own == [probe[a:b] for a, b in spans] else self._unlike).add(char)
        return chars & self._unlike


def in_groups(texts: list[str]) -> Iterator[list[str]]:
    """`texts` in order, in groups that are small enough to split at once."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= GROUP_CHARS:
            yield group
            group, held = [], 0
    yield group
