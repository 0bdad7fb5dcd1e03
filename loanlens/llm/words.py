"""Words made of digits, letters and all characters beyond ASCII, in lower case."""

from __future__ import annotations

#: A-Z become a-z; bytes that belong to no word become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()
