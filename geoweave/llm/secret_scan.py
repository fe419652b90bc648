"""Secrets in whole texts, also where they are encoded, several times over.

Every text is a first layer.  Layers wait in a worklist: each is scanned, and
whatever is encoded in it (URL escapes, Unicode escapes, base64, gzip or zlib)
is unwrapped into further layers, until nothing new appears.  A layer already
seen at the same place is not read again, so encodings that lead back to
themselves end.  Each layer knows which characters of the original text each
of its own stands for.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, islice

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2}|={1,2})")
LINE_BREAK = re.compile(r"\r?\n")
# Compressed layers are read in pieces of about so many characters, cut where no match can be open.
PIECE = 1 << 20
CUT = re.compile(r"""[^A-Za-z0-9+/_.=%\\"':\x20\r\n-]|\n[^\n]{0,14}\n"""
                 r"""|(?i:(?<!password)(?<!passwd)(?<!secret)(?<!token)(?<!key))(?<![:="'\x20])\x20""")
# An unbroken run of such a layer is held up to this length; what is encoded in a longer one is reported as unread.
LONGEST_RUN = 64 << 20


def scan(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` as it is."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
            + [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)])


def unescape(run: str) -> str | None:
    """The characters that a run of URL or Unicode escapes stands for; None if they are none."""
    try:
        if run[0] == "%" or run[1] == "x":
            return bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode()
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def unfold(blocks: Iterator[bytes], packed: bytes = b"") -> Iterator[bytes]:
    """Undo gzip or zlib, as often as it was applied, block by block; ``packed`` is how the layer around began."""
    head = b""
    while len(head) < 3 and (block := next(blocks, None)) is not None:
        head += block
    if head == packed:
        return
    whole = chain([head], blocks)
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and head[1:2] in b"\x01\x5e\x9c\xda" and len(head) > 2:
        yield from unfold(inflate(whole), head)
    else:
        yield from whole


def inflate(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip or zlib stream, and of those joined to it; what follows them and is none is left out."""
    unpacker, later = zlib.decompressobj(47), False
    for block in blocks:
        while block:
            if unpacker.eof:
                unpacker, later = zlib.decompressobj(47), True
            try:
                yield unpacker.decompress(block, PIECE)
            except zlib.error:
                if later:
                    return
                raise
            block = unpacker.unused_data.lstrip(b"\0") if unpacker.eof else unpacker.unconsumed_tail
    yield unpacker.flush()


def read_pieces(data: bytes) -> Iterator[tuple[str, bool]]:
    """The text of a layer in pieces, each with whether it ends inside a run that is too long to hold.

    Raises ValueError or zlib.error where the layer turns out to be no text.
    """
    decoder, held = codecs.getincrementaldecoder("utf-8")(), ""
    for block in chain(unfold(iter([data])), [None]):
        new = decoder.decode(block or b"", final=block is None)
        held += new
        if len(held) > PIECE:
            # The last place to cut is mostly near the end; further back only the new part can have one.
            for back in (1 << 10, len(new) + 32):
                if cuts := [m.end() for m in CUT.finditer(held, max(0, len(held) - back))]:
                    yield held[:cuts[-1]], False
                    held = held[cuts[-1]:]
                    break
            else:
                if len(held) > LONGEST_RUN:
                    # No encoded run goes over a space; what else is open there is read again.
                    space = held.rfind(" ", len(held) - len(new))
                    last = len(held) if space < 0 else space
                    yield held[:last], space < 0
                    held = held[last - 1000:]
    yield held, False


def unwrap(run: str) -> Iterator[tuple[str, bool]] | None:
    """The text inside a base64 run, compressed or not, as from ``read_pieces``; None if there is none."""
    body = LINE_BREAK.sub("", run).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return None
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
        pieces = read_pieces(data)
        first = list(islice(pieces, 2))
        if len(first) < 2:
            return iter(first) if first[0][0] else None
        # Only a layer that is text to its end counts, so a long one is read twice instead of being held.
        for _ in pieces:
            pass
        return read_pieces(data)
    except (ValueError, zlib.error):
        return None


def encoded_runs(layer: str) -> Iterator[tuple[int, int, Iterator[tuple[str, bool]]]]:
    """(start, end, pieces of the text inside) of the base64 runs of a layer, also of those wrapped into lines of one width."""
    done = tried = 0
    for m in BASE64.finditer(layer):
        start, end = m.span()
        if start < done:
            continue
        ends = [end]
        if start >= tried:
            at = end
            while layer[at - 1] != "=" and (line := NEXT_LINE.match(layer, at)) and len(line[1]) <= end - start:
                at = line.end()
                # Behind the last full line, a shorter one may end the run or be the text after it.
                if len(line[1]) < end - start:
                    ends.append(at)
                    break
                ends[1:] = [at]
            tried = at
        for last in reversed(ends):
            if (inner := unwrap(layer[start:last])) is not None:
                yield start, last, inner
                done = last
                break


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], int]:
    """(secrets as they stand, all secrets, number of cuts in runs too long to hold), spans in ``text``, sorted."""
    order = lambda spans: sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    placed = lambda pieces, a, b: ((t, np.broadcast_to(a, len(t)), np.broadcast_to(b, len(t)), cut) for t, cut in pieces)
    plain = scan(text)
    found, unread = set(plain), 0
    # Layers in pieces: (text, original start and end of each of its characters, whether it is cut); None: the text itself
    waiting, seen = [iter([(text, None, None, False)])], set()
    while waiting:
        if (piece := next(waiting[-1], None)) is None:
            waiting.pop()
            continue
        layer, starts, ends, cut = piece
        if not layer:
            continue
        at = lambda a, b: (a, b) if starts is None else (int(starts[a]), int(ends[b - 1]))
        if starts is not None:
            place = (blake2b(layer.encode("utf-8", "surrogatepass")).digest(), *at(0, len(layer)))
            if place in seen:
                continue
            seen.add(place)
            found.update((kind, *at(a, b)) for kind, a, b in scan(layer))
        unread += cut
        parts, first, last, done = [], [], [], 0
        if "%" in layer or "\\" in layer:
            for m in ESCAPES.finditer(layer):
                if (inner := unescape(m[0])) is None:
                    continue
                a, b = m.span()
                if starts is None:
                    first += [np.arange(done, a), np.full(len(inner), a)]
                    last += [np.arange(done + 1, a + 1), np.full(len(inner), b)]
                else:
                    first += [starts[done:a], np.full(len(inner), starts[a])]
                    last += [ends[done:a], np.full(len(inner), ends[b - 1])]
                parts += [layer[done:a], inner]
                done = b
        if parts:
            own = (np.arange(done, len(layer)), np.arange(done + 1, len(layer) + 1)) if starts is None else (starts[done:], ends[done:])
            waiting.append(iter([("".join(parts) + layer[done:], np.concatenate([*first, own[0]]), np.concatenate([*last, own[1]]), False)]))
        waiting += [placed(inner, *at(a, b)) for a, b, inner in encoded_runs(layer)]
    return order(plain), order(found), unread


def secrets(text: str | Column) -> Column:
    """struct<plain, found array<struct<kind, start, end>>, unread int> of each whole text.

    ``plain`` are the secrets that stand in the text as they are, ``found``
    those and the ones inside encoded layers, placed where their encoding
    stands.  Offsets are code points, end exclusive.  ``unread`` counts
    the cuts in unbroken runs of encoded layers that are too long to be held
    and so may not be decoded.  Null is read as empty.
    """
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.udf(f"plain {spans}, found {spans}, unread int")
    def secrets_of(value):
        return find_secrets(value or "")

    return secrets_of(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
