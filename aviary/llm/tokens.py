"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import re
from array import array

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END = "<|endoftext|>"
#: White space that the pattern would need too deep a search for.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


class TextTokenizer:
    """Encodes texts by ``ranks``, the text of a rank file: a base64 token and its id on each line.

    The id after the last rank stands for ``<|endoftext|>``.
    """

    def __init__(self, ranks: str):
        import tiktoken

        tokens = {base64.b64decode(t): int(n) for t, n in (line.split() for line in ranks.splitlines() if line)}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={END: len(tokens)})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=tokens, special_tokens={})

    def __call__(self, text: str | None) -> bytes:
        """Ids of the whole text as 32-bit numbers; none for a null or empty text."""
        if not text:
            return b""
        ids, start = array("I"), 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end()
            if end < len(text) and not text.startswith(END, end):
                end -= 1  # the last blank may belong to the word behind it
            ids.extend(self.encode(text[start : blank.start()]))
            ids.extend(self.unsplit.encode_ordinary(text[blank.start() : end]))
            start = end
        ids.extend(self.encode(text[start:]))
        return ids.tobytes()

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text, allowed_special="all") if "<|" in text else self.coder.encode_ordinary(text)


@functools.lru_cache(maxsize=2)
def text_tokenizer(ranks: str) -> TextTokenizer:
    """The tokenizer for ``ranks``, kept for the next task of the same worker."""
    return TextTokenizer(ranks)
