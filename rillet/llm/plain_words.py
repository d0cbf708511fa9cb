"""Words of a text as UTF-8 bytes: A to Z in lower case, other letters as they are."""

from __future__ import annotations


def separators(kept: str = "") -> bytes:
    """Table for ``bytes.translate`` that lower-cases A to Z and blanks all other ASCII signs but those in ``kept``.

    Every byte of a character beyond ASCII stays, so no such character is torn or changed.
    """
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for char in kept + "abcdefghijklmnopqrstuvwxyz":
        table[ord(char)] = ord(char)
        table[ord(char.upper())] = ord(char)
    return bytes(table)


LETTERS = separators()
LETTERS_AND_DIGITS = separators("0123456789")


def plain_words(text: bytes | None, table: bytes) -> list[bytes]:
    """The words of a text in order, repeats included; none for a null text."""
    return text.translate(table).split() if text else []
