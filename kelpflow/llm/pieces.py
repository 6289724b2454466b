"""Word pieces of a public vocabulary: every piece inside a word is found by its polynomial hash."""

from __future__ import annotations

import os

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words are scored in parts of at most this many characters; the parts' scores add up.
PART = 64


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_symbols() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def load_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary, in rank order, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


def word_parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with a word-start mark, cut into parts of at most PART characters, and the word of each part."""
    parts, owner = [], []
    for i, word in enumerate(words):
        marked = "▁" + word
        for k in range(0, len(marked), PART):
            parts.append(marked[k : k + PART])
            owner.append(i)
    return parts, np.array(owner, np.int64)


def letters(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points as a matrix padded with zeros, and the lengths."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    width = int(sizes.max(initial=0))
    flat = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.zeros((len(parts), width), np.uint32)
    table[np.arange(width) < sizes[:, None]] = flat
    return table, sizes


class PieceIndex:
    """Finds pieces by length and hash. Piece ``len(pieces)`` stands for a character that no piece covers."""

    def __init__(self, pieces: list[str]):
        self.count = len(pieces)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for n in sorted(set(sizes.tolist())):
            at = np.flatnonzero(sizes == n)
            table, _ = letters([pieces[i] for i in at.tolist()])
            keys = self.prefix_hashes(table)[:, n]
            order = np.argsort(keys)
            self.by_length[n] = keys[order], at[order]
        self.powers = BASE ** np.arange(max(self.by_length, default=1) + 1, dtype=np.uint64)

    @staticmethod
    def prefix_hashes(table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(table), table.shape[1] + 1), np.uint64)
        for i in range(table.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + table[:, i]
        return out

    def ending(self, hashes: np.ndarray, end: int, n: int) -> np.ndarray:
        """The piece of length ``n`` that ends at character ``end`` in each row, or -1."""
        keys, ids = self.by_length[n]
        want = hashes[:, end] - hashes[:, end - n] * self.powers[n]
        at = np.searchsorted(keys, want)
        at[at == len(keys)] = 0
        found = np.where(keys[at] == want, ids[at], -1)
        return np.where(found < 0, self.count, found) if n == 1 else found
