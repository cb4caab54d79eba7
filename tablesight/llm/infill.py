"""Fill-in-the-middle examples, cut from texts stored as seekable frames.

A text is stored as independent zstandard frames with the running count of its
units: runs of ASCII letters, and every other character by itself. To cut a
text at a unit, only the frame that holds the cut is opened. Outputs are read
frame by frame in the order that their form asks for, so a very long text is
never unpacked as a whole where digests are wanted. The stored table can be cut
anew, with another seed, as often as training asks for it.

The cuts and the form follow from a hash of the seed and the document's id.
Some texts stay plain; the others become prefix, suffix, middle (``psm``) or
suffix, prefix, middle (``spm``), each part behind its mark.

Defined results: a null or empty text has no units and stays plain, and so does
a text that holds one of the marks; a null id is hashed as no digits; repeated
rows are cut alike. Input columns named like an added column are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tablesight.llm.batches import annotate, utf8

FRAME_BYTES = 1 << 16
LEVEL = 1
PLAIN_PERCENT, SPM_PERCENT = 10, 20
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_packer, _opener = zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()

Place = tuple[int, int]


def unit_starts(data: bytes) -> np.ndarray:
    """Where the units of ``data`` (UTF-8) begin."""
    codes = np.frombuffer(data, np.uint8)
    letter = _LETTER[codes]
    begins = (codes & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def count_chars(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def pack_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """The frames of a text, each with the units and characters begun up to its end."""
    frames, units, chars, start = [], 0, 0, 0
    while start < len(text):
        end = min(start + frame_bytes, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        data = text[start:end]
        within = start > 0 and _LETTER[text[start - 1]] and _LETTER[data[0]]
        units, chars, start = units + len(unit_starts(data)) - int(within), chars + count_chars(data), end
        frames.append({"data": _packer.compress(data), "units": units, "chars": chars})
    return frames


class SeekableText:
    """Reads a stored text from any unit to any other; holds one open frame."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.ends = np.array([f["units"] for f in frames], np.int64)
        self.units = frames[-1]["units"] if frames else 0
        self.at, self.data = -1, b""

    def open(self, frame: int) -> bytes:
        if frame != self.at:
            self.at, self.data = frame, _opener.decompress(self.frames[frame]["data"])
        return self.data

    def seek(self, unit: int) -> tuple[Place, int]:
        """The frame and byte where ``unit`` begins (the end, if there is none), and the characters before it."""
        if unit >= self.units:
            return (len(self.frames), 0), self.frames[-1]["chars"] if self.frames else 0
        frame = int(np.searchsorted(self.ends, unit, "right"))
        before = self.frames[frame - 1] if frame else {"units": 0, "chars": 0}
        data = self.open(frame)
        starts = unit_starts(data)
        # A frame that begins within a unit has one start that does not count.
        starts = starts[len(starts) - (self.frames[frame]["units"] - before["units"]):]
        byte = int(starts[unit - before["units"]])
        return (frame, byte), before["chars"] + count_chars(data[:byte])

    def read(self, start: Place = (0, 0), end: Place | None = None) -> Iterator[bytes]:
        """The text between two places, frame by frame."""
        last, stop = end or (len(self.frames), 0)
        for frame in range(start[0], last + (stop > 0)):
            data = self.open(frame)
            yield data[start[1] if frame == start[0] else 0:stop if frame == last else len(data)]

    def holds_mark(self) -> bool:
        tail = b""
        for data in self.read():
            data = tail + data
            if any(mark in data for mark in MARKS.values()):
                return True
            tail = data[-2:]
        return False


def draws(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that follow from the seed and the id: two cuts, plain or not, and the form."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def arrange(text: SeekableText, seed: int, doc_id: object) -> tuple[str, int | None, int | None, Callable[[], Iterator[bytes]]]:
    """Form, characters of prefix and middle (None if plain), and what reads the output piece by piece."""
    first, second, plain, form = draws(seed, doc_id)
    if not text.units or plain % 100 >= 100 - PLAIN_PERCENT or text.holds_mark():
        return "plain", None, None, text.read
    cuts = sorted((first % (text.units + 1), second % (text.units + 1)))
    (low, before), (high, until) = map(text.seek, cuts)
    parts = {"prefix": ((0, 0), low), "middle": (low, high), "suffix": (high, None)}
    form = "spm" if form % 100 < SPM_PERCENT else "psm"

    def pieces() -> Iterator[bytes]:
        for part in FORMS[form]:
            yield MARKS[part]
            yield from text.read(*parts[part])

    return form, before, until - before, pieces


def _parts(output: Iterable[bytes], form: str) -> Iterator[tuple[str, bytes]]:
    """The pieces of an output without its marks, each with the part it belongs to."""
    order, part, rest = iter(FORMS[form]), "", b""
    ahead = next(order)
    for piece in output:
        rest += piece
        while ahead and (at := rest.find(MARKS[ahead])) >= 0:
            if at:
                yield part, rest[:at]
            rest, part, ahead = rest[at + len(MARKS[ahead]):], ahead, next(order, "")
        # The last bytes may begin a mark.
        sure = len(rest) - (len(MARKS[ahead]) - 1 if ahead else 0)
        if sure > 0:
            yield part, rest[:sure]
            rest = rest[sure:]
    yield part, rest


def restore(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The exact text that ``output`` was made of, piece by piece; the suffix waits in packed pieces."""
    if form == "plain":
        yield from output
        return
    suffix = []
    for part, piece in _parts(output, form):
        if part == "suffix":
            suffix.append(_packer.compress(piece))
        else:
            yield piece
    for piece in suffix:
        yield _opener.decompress(piece)


def _sha256(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def store_frames(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                 frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """The ``keep`` columns (default: all but the text) of ``docs`` with ``frames``, the packed text."""
    def pack(batch: pa.RecordBatch) -> list[pa.Array]:
        kind = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])
        return [pa.array([pack_frames(t, frame_bytes) for t in utf8(batch, text_col)], pa.list_(kind))]

    kept = [c for c in (keep or docs.columns) if c != text_col]
    return annotate(docs, pack, "frames array<struct<data: binary, units: bigint, chars: bigint>>", kept)


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: int = 1, digest_only: bool = False) -> DataFrame:
    """The columns of a stored table, without its frames, and ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and the training text ``output``; with ``digest_only`` its SHA-256 and that of the text restored from it."""
    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        rows = []
        for doc_id, frames in zip(column(id_col).to_pylist(), column("frames")):
            text = SeekableText(frames.as_py())
            form, prefix, middle, pieces = arrange(text, seed, doc_id)
            if digest_only:
                made = [_sha256(pieces()), _sha256(restore(pieces(), form))]
            else:
                made = [b"".join(pieces()).decode()]
            rows.append((text.units, form, prefix, middle, *made))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * (1 + digest_only)]
        return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]

    made = "output_sha256 string, restored_sha256 string" if digest_only else "output string"
    return annotate(stored, cut, f"n bigint, form string, prefix_chars bigint, middle_chars bigint, {made}",
                    keep=[c for c in stored.columns if c != "frames"])
