"""Locate and read the vocabulary files of pretrained tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_BYTES = 64 << 20


def vocabulary_path(filename: str, vocab_dir: str | None = None) -> str:
    """Return the path of ``filename`` in ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = vocab_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not vocab_dir:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(vocab_dir, filename)


def read_vocabulary(path: str) -> str:
    """Read a driver-local file. Its content is sent to the executors, which need no local copy."""
    if Path(path).stat().st_size > _MAX_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return Path(path).read_text(encoding="utf-8")
