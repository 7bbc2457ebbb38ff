"""Vocabulary file readers. Files are read on the driver and broadcast, so executors do not need a local copy."""

import base64
import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def read_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under `$TOKENIZER_DIR` if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}."
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary.")
    return file.read_bytes()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = read_file(path, "byte_bpe_50k.tiktoken").splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for every single byte."
        )
    return ranks
