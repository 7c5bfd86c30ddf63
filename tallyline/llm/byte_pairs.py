"""Text segments that a byte-level byte-pair tokenizer treats independently of each other."""

from __future__ import annotations

import json
import os
import re

#: Unicode white space, written as the inside of a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A word with at most one blank before it, or white space up to there. No token crosses a segment's border.
SEGMENT = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Pieces of a segment within which pairs merge: contractions, letters, digits, other signs, white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Segments kept per Python worker, and the longest one kept; beyond, they are worked out again.
KEPT_SEGMENTS, KEPT_LENGTH = 1_000_000, 64


class Remembered(dict):
    """Results of a function of a segment. Words repeat, so most look-ups cost no call."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, segment: str):
        result = self.work(segment)
        if len(segment) <= KEPT_LENGTH:
            if len(self) >= KEPT_SEGMENTS:
                self.clear()
            self[segment] = result
        return result


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text. It is read once by the driver and sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_strings(spec: dict) -> re.Pattern | None:
    """Matches the strings that become one token wherever they stand in a text."""
    added = sorted((t["content"] for t in spec.get("added_tokens") or []), key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, added))})") if added else None


def splits_at_spaces(spec: dict) -> bool:
    """Whether the tokenizer is a byte-level one whose tokens never cross the borders of segments."""
    first = spec.get("pre_tokenizer") or {}
    return (spec["model"].get("type") == "BPE" and spec.get("normalizer") is None and first.get("type") == "ByteLevel"
            and first.get("use_regex", True) and not first.get("add_prefix_space", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens") or []))


def parsed(text: str) -> dict:
    return json.loads(text)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the rest from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids of all tokens by their bytes, if ids rise in the order of merges, so that they serve as ranks."""
    vocab, letters = spec["model"]["vocab"], {letter: b for b, letter in enumerate(byte_letters())}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merged = [vocab["".join(pair)] for pair in pairs]
    if not letters.keys() <= vocab.keys() or sorted(set(merged)) != merged or max(vocab[c] for c in letters) > min(merged, default=0):
        return None
    added = {t["content"] for t in spec.get("added_tokens") or []}
    return {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
