"""Decode RFC 2047 encoded words with Python's codecs, because Spark supports few mail charsets."""

import binascii
import re

_ENCODED_WORD_RE = re.compile(r"=\?([^?\s*]+)(?:\*[^?\s]*)?\?([BbQq])\?([^?]*)\?=")


def _decode_bytes(data: bytes, charset: str) -> str:
    try:
        return str(data, charset, "replace")
    except (LookupError, ValueError):
        return str(data, "utf-8", "replace")


def decode_words(text: str) -> str:
    """Decode the encoded words in a header or file name.

    Adjacent words with the same charset are concatenated before decoding, since a multibyte character
    may span them. Unknown charsets fall back to UTF-8. Malformed words and other text are left unchanged.
    """
    if "=?" not in text:
        return text
    decoded = ""
    buffer = b""
    charset = ""
    position = 0
    for match in _ENCODED_WORD_RE.finditer(text):
        word_charset, encoding, encoded_text = match.groups()
        try:
            data = (
                binascii.a2b_base64(encoded_text + "==")
                if encoding in "Bb"
                else binascii.a2b_qp(encoded_text, header=True)
            )
        except ValueError:
            continue
        plain_text = text[position : match.start()]
        if charset and plain_text.isspace():
            plain_text = ""
        if plain_text or word_charset.lower() != charset:
            decoded = decoded + _decode_bytes(buffer, charset) + plain_text
            buffer = b""
        buffer = buffer + data
        charset = word_charset.lower()
        position = match.end()
    return decoded + _decode_bytes(buffer, charset) + text[position:]
