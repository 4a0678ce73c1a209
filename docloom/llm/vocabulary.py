"""Byte-level BPE vocabularies loaded from tiktoken rank files."""

import base64
import os
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern that goes with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern has no lookbehind and reads at most this many characters past the end of a match.
LOOKAHEAD = 2
DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank, which is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local file of base64 tokens and ranks, by default from `TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
        ) as file:
            lines = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merges(self) -> list[tuple[int, int, int]]:
        """Return (left, right, merged) ids for each token pair whose concatenation is a token."""
        ranks = self.ranks
        return [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]


@cache
def pre_tokenizer() -> regex.Pattern:
    """Compile `SPLIT_PATTERN` so that it splits text exactly as tiktoken does.

    `regex` and tiktoken may use different Unicode versions, in which case they disagree on whether
    recently assigned characters are letters or digits.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, _tiktoken_char_class(category, characters))
    return regex.compile(pattern, regex.VERSION1)


def _tiktoken_char_class(category: str, characters: str) -> str:
    """Build a regex character class matching tiktoken's definition of a Unicode category.

    This relies on tiktoken encoding only the text that matches its pattern.
    """
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "category", pat_str=category, mergeable_ranks=single_bytes, special_tokens={}
    )
    tiktoken_chars = set(bytes(encoding.encode_ordinary(characters)).decode())
    mismatches = sorted(
        map(
            ord,
            tiktoken_chars.symmetric_difference(regex.findall(category, characters)),
        )
    )
    if not mismatches:
        return category
    runs = np.split(mismatches, np.flatnonzero(np.diff(mismatches) > 1) + 1)
    # Test the overall range first so that common characters skip the individual range checks.
    full_range, *ranges = (
        f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in [mismatches, *runs]
    )
    return f"[{category}~~[[{full_range}]&&[{''.join(ranges)}]]]"
