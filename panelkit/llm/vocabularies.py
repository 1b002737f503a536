"""Load tokenizer files. They are read on the driver and shipped to executors with the job's tasks."""

import os
from pathlib import Path

from panelkit.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the file size because every executor gets a copy of the tokenizer.
MAX_FILE_BYTES = 64 << 20


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not file.is_file():
        raise InputError(
            f"there is no tokenizer file {file}; give its full path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise InputError(
            f"the tokenizer file {file} has more than {MAX_FILE_BYTES} bytes"
        )
    return file.read_bytes()
