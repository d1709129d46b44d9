"""Word-shape features: text with each letter and digit replaced by its character class."""

import string

import numpy as np

_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 64,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def long_shapes(text: bytes) -> bytes:
    """Map text to word shapes, e.g. `Tel. 555` to `Aaa. 000`. Non-ASCII maps to `a`; word count is preserved."""
    return (
        text.decode(errors="replace")
        .encode()
        .translate(_CHAR_CLASS_TABLE, _CONTINUATION_BYTES)
    )


def short_shapes(text: bytes) -> bytes:
    """Return `long_shapes` with runs of the same character collapsed, e.g. `Tel. 555` becomes `Aa. 0`."""
    codes = np.frombuffer(long_shapes(text), np.uint8)
    return codes[:1].tobytes() + codes[1:][codes[1:] != codes[:-1]].tobytes()
