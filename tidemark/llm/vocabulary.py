"""Tokenizer files. Every worker reads them from the same path."""

import os

from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation and padding, on one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
