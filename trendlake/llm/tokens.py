"""Exact byte-level BPE tokens by words, shared by token counting and encoding.

The split pattern of these tokenizers starts a new pre-token wherever a space
follows a character that isn't white space, so text can be cut there and the
parts encoded alone. Words repeat far more than texts do, and each is encoded
once for a worker process.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

# Characters that some version of the pattern may take for white space; no cut is made after them.
CUT = re.compile(r"(?<![\s\u180e\u200b\ufeff]) ")
NO_CUT = re.compile(r"[\s\u180e\u200b\ufeff] ")
KEPT_WORDS = 300_000  # words whose result a worker keeps; then it starts anew


def default_tokenizer() -> str:
    """The vocabulary file used when none is given, from the folder in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A tokenizer that neither truncates nor pads and keeps to its task's core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# How byte-level BPE splits text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words in which every library tells letters, digits and white space apart alike, and that hold no special token.
PLAIN = re.compile(r"[\n!-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")


@lru_cache(maxsize=2)
def plain_encoder(path: str) -> Callable[[str], list[int]] | None:
    """A several times faster encoder for text made of ``PLAIN`` words and spaces, from the same vocabulary.

    None if the vocabulary's ids don't rise with its merges, or if it splits or changes text in another way.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split, vocabulary = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not spec["normalizer"]
    if not usual or merged != sorted(merged) or any("<" not in t["content"] for t in spec["added_tokens"]):
        return None
    # Printable bytes stand for themselves in the vocabulary, the others for the characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def words_of(text: str) -> list[str]:
    """The parts of a text between safe cuts. The space at each cut is left out."""
    return CUT.split(text) if NO_CUT.search(text) else text.split(" ")


class WordMemo(dict):
    """What ``result`` makes of the token ids of " " + word, for the words asked for lately.

    ``known`` holds results that are there from the start and always stay.
    """

    def __init__(self, path: str, result: Callable[[list[int]], object], known: dict | None = None):
        super().__init__(known or {})
        self.tokenizer, self.plain, self.result, self.known = load_tokenizer(path), plain_encoder(path), result, known or {}

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are new."""
        if len(self) > KEPT_WORDS + len(self.known):
            self.clear()
            self.update(self.known)
        if new := {w for w in words if w not in self}:
            if self.plain:
                self.update((w, self.result(self.plain(" " + w))) for w in new if PLAIN.fullmatch(w))
            new = [w for w in new if w not in self]
            found = self.tokenizer.encode_batch_fast([" " + w for w in new], add_special_tokens=False)
            self.update(zip(new, (self.result(x.ids) for x in found)))

    def first(self, word: str) -> object:
        """The result for a word that no space precedes."""
        return self.result(self.tokenizer.encode(word, add_special_tokens=False).ids if word else [])
