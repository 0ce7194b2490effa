"""Secrets in texts: known formats and strings that compression finds novel.

Three patterns find assignments, access keys and long hexadecimal strings. Beyond
them, private keys in PEM blocks are secrets as a whole, and long mixed strings next
to a sensitive word are candidates. A candidate's
novelty is the number of bytes that it adds to the zstandard-compressed text around
it, with a dictionary of common identifiers: names and words repeat what is known,
random keys hardly compress. Candidates that stay near their full length are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import map_columns

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that make a long string near them suspicious.
SENSITIVE = re.compile(
    r"password|passwd|passphrase|secret|token|(?:api|private|access)[_\x20-]?key|credential|authorization|bearer|signature",
    re.ASCII | re.IGNORECASE)
# A candidate starts where a string does or after an assignment sign; VALUE finds those behind the signs inside it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?!=)[A-Za-z0-9+/_=-]{16,}")
VALUE = re.compile(r"(?<==)[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
# A private key up to its end line; if that is missing, its lines of base64.
PEM = re.compile(
    r"-----BEGIN (?:[A-Z0-9]+ ){0,4}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z0-9 ]+-----"
    r"|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})*(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]+\s*\Z)?)")
# Identifiers that surround secrets in code and settings.
IDENTIFIERS = (
    "authorization bearer access_key secret_key private_key public_key client_id client_secret api_key "
    "access_token refresh_token session_token password username credential signature certificate "
    "configuration environment production development database connection localhost example "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 0000000000000000 xxxxxxxxxxxxxxxx "
).encode()
CONTEXT = 256  # characters on either side that prime the compressor
REACH = 64  # characters between a sensitive word and a candidate
NOVELTY = 0.8  # added bytes per byte of a reported candidate


class Novelty:
    """Bytes that a string adds to its surroundings under a dictionary of identifiers."""

    def __init__(self):
        known = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)

    def __call__(self, candidate: str, before: str, after: str) -> float:
        around = (before + "\n" + after + "\n").encode("utf-8", "surrogatepass")
        packed = candidate.encode()
        return (len(self.packer.compress(around + packed)) - len(self.packer.compress(around))) / len(packed)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the three patterns' matches, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def novel_secrets(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Private keys, and incompressible strings shortly after a sensitive word that no known secret overlaps."""
    keys = [(m.start(), m.end(), 3) for m in PEM.finditer(text)]
    starts, ends = _merged(known + keys)
    found = []

    def novel(start: int, end: int) -> bool:
        mixed = _DIGIT.search(text, start, end) and _LETTER.search(text, start, end)
        after = bisect_right(ends, start)
        if not mixed or (after < len(ends) and starts[after] < end):
            return False
        return novelty(text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]) >= NOVELTY

    tried = reach = 0
    for word in SENSITIVE.finditer(text):
        if word.end() + REACH > reach:
            reach = _past_run(text, word.end() + REACH)
        for match in CANDIDATE.finditer(text, max(word.end(), tried), reach):
            tried = match.end()
            if novel(*match.span()):
                found.append((*match.span(), 3))
            else:
                found += [(*value.span(), 3) for value in VALUE.finditer(text, *match.span()) if novel(*value.span())]
        tried = max(tried, reach)
    return keys + found


def _merged(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


_RUN_END = re.compile(r"[^A-Za-z0-9+/_=-]|\Z")


def _past_run(text: str, place: int) -> int:
    """``place``, moved to the end of the string that it cuts."""
    return len(text) if place >= len(text) else _RUN_END.search(text, place).start()


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every row: doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans.

    ``spans`` lists kind:start:end by start, in code points with the end exclusive;
    ``base_sha256`` is the digest of that list without the novel ones. Spans of
    different patterns may overlap. Null texts count as empty; repeated rows give
    repeated results; other columns are ignored.
    """
    novelty: list[Novelty] = []

    def run(columns: dict) -> dict:
        if not novelty:
            novelty.append(Novelty())
        names = ("n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans")
        out: dict[str, list] = {"doc_id": columns["doc_id"], **{name: [] for name in names}}
        for text in columns["text"]:
            known = known_secrets(text or "")
            every = sorted(known + novel_secrets(text or "", known, novelty[0]), key=lambda span: (span[0], span[2]))
            for kind in range(4):
                out[names[kind]].append(sum(span[2] == kind for span in every))
            out["base_sha256"].append(hashlib.sha256(_written(known).encode()).hexdigest())
            out["spans"].append(_written(every))
        return out

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_novel long, "
                                  "base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mask``; overlapping spans become one mask.

    All rows and columns stay; null texts stay null.
    """
    novelty: list[Novelty] = []

    def run(columns: dict) -> dict:
        if not novelty:
            novelty.append(Novelty())
        masked = []
        for text in columns[text_column]:
            known = known_secrets(text or "")
            parts, done = [], 0
            for start, end, _ in sorted(known + novel_secrets(text or "", known, novelty[0])):
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            masked.append("".join([*parts, text[done:]]) if parts else text)
        return columns | {text_column: masked}

    return map_columns(docs, run, docs.schema)
