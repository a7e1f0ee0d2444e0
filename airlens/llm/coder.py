"""Token ids of whole texts by a byte-level vocabulary, safe for long runs of white space.

The library's split pattern looks ahead from every position of a run of white
space, which overflows its stack on very long ones.  Such a run is cut out
first: all but its last character are one piece of the pattern, and the last
one belongs to what follows.
"""

from __future__ import annotations

import numpy as np
import regex
import tiktoken

from airlens.llm.bpe import PATTERN

LONG = 10_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG},}}")


class TextCoder:
    """Encodes texts; strings of special tokens are plain text unless named in ``special``."""

    def __init__(self, tokens: list[bytes], special: dict[str, int] | None = None):
        ranks = {token: i for i, token in enumerate(tokens)}
        self.special = set(special or ())
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special or {})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def _split(self, text: str) -> np.ndarray:
        return self.split.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers."""
        if len(text) < LONG:
            return self._split(text)
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self._split(text[start : run.start()]))
            parts.append(self.whole.encode_to_numpy(text[run.start() : end]))
            start = end
        return np.concatenate([*parts, self._split(text[start:])])
