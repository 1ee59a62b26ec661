"""Read tokenizer definition files for the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

from wardlens.errors import MissingInputError

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition. The contents are sent to the executors, so only the driver needs the file.

    If no path is given, read the default tokenizer from the directory set in TOKENIZER_DIR.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInputError(
            f"Give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER))
    if not file.is_file():
        raise MissingInputError(f"No tokenizer was found at {file}.")
    return file.read_text(encoding="utf-8")
