"""Decoders for encodings that can obfuscate text: URL escapes, Unicode obfuscation, base64 and compression.

Decoded bytes are stored as Latin-1 strings, one character per byte, so the same regexes work on every layer.
"""

import binascii
import bz2
import html
import lzma
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import zstandard

Span = tuple[int, int]

_URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
_UNICODE_ESCAPE = "|".join(
    [
        r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}",
        r"""\\["'/\\]""",
        r"&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);",
        # Invisible characters (including UTF-16 null bytes) and full-width ASCII variants.
        "[\\x00\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]",
        # Zero-width and full-width characters as UTF-8 bytes read as Latin-1.
        "\xe2\x80[\x8b-\x8d]|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]",
    ]
)
_FULL_WIDTH_SHIFT = 0xFEE0

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# At least 16 base64 characters, optionally wrapped at typical line widths.
_BASE64 = re.compile(
    rf"(?<!{_BASE64_CHAR})(?:(?:{_BASE64_CHAR}{{60,}}+\r?\n)++{_BASE64_CHAR}*+|{_BASE64_CHAR}{{16,}}+)={{0,2}}"
)
# Distinguishes base64 from a long word by an uppercase letter or digit after the first character.
_BASE64_HINT = rf"{_BASE64_CHAR}{{7}}[A-Z0-9]|{_BASE64_CHAR}[A-Z0-9]{_BASE64_CHAR}{{7}}"
_URL_SAFE = str.maketrans("-_", "+/")

# Magic bytes for each compression format.
_MAGIC = {
    "gzip": "\x1f\x8b\x08",
    "zlib": "\x78[\x01\x5e\x9c\xda]",
    "bzip2": "BZh[1-9]1AY&SY",
    "xz": "\xfd7zXZ",
    "zstd": "\\x28\xb5\x2f\xfd",
}
_COMPRESSED = re.compile(
    "|".join(f"(?P<{name}>{magic})" for name, magic in _MAGIC.items())
)
# Keep input chunks small enough that none can expand beyond a few megabytes.
_DECOMPRESS_CHUNK_BYTES = 128
_XZ_MEMORY_LIMIT = 2**27

# Text that doesn't match has nothing to decode. The pattern must be valid in both Python and RE2.
ENCODED_PATTERN = "|".join(
    [_URL_ESCAPE, _UNICODE_ESCAPE, _BASE64_HINT, *_MAGIC.values()]
)


@dataclass(frozen=True)
class DecodedSegment:
    """The decoded text of one encoded segment. ``locate`` maps a decoded span back to its source span."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


def unwrap(text: str, max_bytes: int) -> Iterator[DecodedSegment]:
    """Decode one layer of every segment that looks encoded. Decompression stops once output exceeds ``max_bytes``."""
    yield from _unescape_lines(
        text, "url", re.compile(_URL_ESCAPE), lambda escape: chr(int(escape[1:], 16))
    )
    yield from _unescape_lines(
        text, "unicode", re.compile(_UNICODE_ESCAPE), _decode_escape
    )
    for base64_match in _BASE64.finditer(text):
        if re.search(_BASE64_HINT, base64_match[0]):
            yield from _decode_base64(base64_match)
    for magic_match in _COMPRESSED.finditer(text):
        yield _decompress(text, magic_match.start(), magic_match.lastgroup, max_bytes)


def _decode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in "\\%":
        return escape[1] if len(escape) == 2 else chr(int(escape[2:].strip("{}"), 16))
    character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
    return chr(ord(character) - _FULL_WIDTH_SHIFT) if character > "\uff00" else ""


def _unescape_lines(
    text: str, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[DecodedSegment]:
    """Decode each line that contains an escape in full, since an escape may be just one character of a longer value."""
    end = 0
    while first_match := pattern.search(text, end):
        start = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end())
        end = len(text) if end < 0 else end
        # Part i starts at ``decoded_offsets[i]`` in the decoded line and at ``source_offsets[i]`` in the source text.
        parts, source_offsets = [], array("q", [start])
        for escape in pattern.finditer(text, first_match.start(), end):
            parts += [text[source_offsets[-1] : escape.start()], decode(escape[0])]
            source_offsets.extend(escape.span())
        parts.append(text[source_offsets[-1] : end])
        decoded_offsets = array("q", accumulate(map(len, parts), initial=0))
        yield DecodedSegment(
            encoding,
            "".join(parts),
            _build_span_mapper(decoded_offsets, source_offsets),
        )


def _build_span_mapper(
    decoded_offsets: array, source_offsets: array
) -> Callable[[int, int], Span]:
    """Build a decoded-to-source span mapper for parts that alternate between literal text and decoded escapes."""

    def get_source_span(position: int) -> Span:
        index = bisect_right(decoded_offsets, position) - 1
        source_pos = source_offsets[index] + position - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (source_pos, source_pos + 1)
        )

    return lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1])


def _decode_base64(match: re.Match) -> Iterator[DecodedSegment]:
    """Decode the match at all four alignments, since the payload may be prefixed by a path or a name."""
    lines = list(re.finditer(f"{_BASE64_CHAR}+", match[0]))
    encoded = "".join(line[0] for line in lines).translate(_URL_SAFE)
    line_offsets = list(accumulate((len(line[0]) for line in lines), initial=0))

    def get_source_pos(position: int) -> int:
        line_index = bisect_right(line_offsets, position) - 1
        return (
            match.start()
            + lines[line_index].start()
            + position
            - line_offsets[line_index]
        )

    def decode(offset: int) -> DecodedSegment:
        def locate(start: int, end: int) -> Span:
            encoded_end = offset + (4 * end + 2) // 3
            return get_source_pos(offset + 4 * start // 3), (
                match.end()
                if encoded_end >= len(encoded)
                else get_source_pos(encoded_end - 1) + 1
            )

        has_extra_char = (len(encoded) - offset) % 4 == 1
        data = binascii.a2b_base64(
            encoded[offset : len(encoded) - has_extra_char] + "=="
        )
        return DecodedSegment("base64", data.decode("latin-1"), locate)

    return map(decode, range(4))


def _decompress(text: str, start: int, encoding: str, max_bytes: int) -> DecodedSegment:
    """Decompress as much as possible of the stream at ``start``. Every decoded span maps to the whole stream."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=_XZ_MEMORY_LIMIT),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[encoding]()
    output, end = bytearray(), start
    try:
        while end < len(text) and not decompressor.eof and len(output) <= max_bytes:
            chunk = text[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            max_length_args = (
                () if encoding == "zstd" else (max_bytes + 1 - len(output),)
            )
            output += decompressor.decompress(chunk, *max_length_args)
        end -= len(decompressor.unused_data)
    except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        pass  # Corrupt stream or false-positive magic bytes: keep the partial output.
    return DecodedSegment(
        encoding, output.decode("latin-1"), lambda _start, _end: (start, end)
    )
