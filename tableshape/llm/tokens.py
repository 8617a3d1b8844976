"""Token ids of whole texts, from a byte-level vocabulary file.

Ids equal those of the ``tokenizers`` library with ``byte_bpe_50k.json`` and without added
special tokens; the same vocabulary is read as ranks by ``tiktoken``, which is several times
as fast.
"""

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern and the special token that belong to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class TextEncoder:
    """Encodes texts to ids; NULL is encoded like an empty text.

    ``folder`` holds the vocabulary files (default: the TOKENIZER_DIR setting).
    """

    def __init__(self, folder: str | None = None):
        self.folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(self.folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL)

    def encode(self, text: str | None) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # a run of white space too long for the fast splitter
            slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
