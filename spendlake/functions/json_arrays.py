"""Where the elements of a long JSON array lie in its text."""

from __future__ import annotations

import codecs
import json
import re

#: Bytes that are decoded at once; more if an element is longer.
WINDOW = 1 << 20

_OPENING = re.compile(rb"[ \t\n\r]*([\[{]?)[ \t\n\r]*(\]?)")
_AFTER = re.compile(r"[ \t\n\r]*([,\]]?)[ \t\n\r]*")


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_DECODER = json.JSONDecoder(parse_constant=_no_json)


def element_spans(text: memoryview, window: int = WINDOW) -> list[tuple[int, int]] | None:
    """Start and end byte of each element of a JSON array; one span for a single object.

    None if the text is neither.
    """
    opening = _OPENING.match(text)
    if not opening[1]:
        return None
    if opening[1] == b"{":
        whole = element_spans(memoryview(b"[%b]" % text), window)
        return [(start - 1, end - 1) for start, end in whole] if whole and len(whole) == 1 else None
    if opening[2]:
        return [] if not bytes(text[opening.end():]).strip(b" \t\n\r") else None

    spans: list[tuple[int, int]] = []
    at, size = opening.end(), window   # the next element's first byte
    while True:
        try:
            part, read = codecs.utf_8_decode(text[at:at + size], "strict", at + size >= len(text))
        except UnicodeDecodeError:
            return None
        last, narrow = at + read == len(text), part.isascii()
        i, before = 0, at
        while True:
            try:
                _, end = _DECODER.raw_decode(part, i)
            except RecursionError:
                return None
            except ValueError:
                break
            after = _AFTER.match(part, end)
            if not last and (not after[1] or after.end() == len(part)):
                break   # the rest of a number or of the gap may follow
            if not after[1]:
                return None
            start, at = at, at + (after.end() - i if narrow else len(part[i:after.end()].encode()))
            spans.append((start, start + (end - i if narrow else len(part[i:end].encode()))))
            i = after.end()
            if after[1] == "]":
                return spans if at == len(text) else None
        if last:
            return None
        size = window if at > before else 2 * size
