"""Secret scanning: three fixed patterns, and a token-efficiency test for other random strings.

A BPE vocabulary has long tokens for human-written text but not for random strings. Words average
three or more characters per token, while a random key averages fewer than two.
"""

import base64
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.tables import read_tokenizer_file
from tastegrid.llm.texts import clean_text, text_slices

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 1.8
PLACEHOLDER = "[SECRET]"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret itself.
# Matches of the last kind are only candidates for the token-efficiency test.
_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}
*BASE_KINDS, RANDOM = KINDS = tuple(_PATTERNS)

# Strings that look random but are public: UUIDs, ULIDs, integrity hashes, content addresses, and
# hexadecimal digests from MD5 to SHA-512.
_KNOWN_NON_SECRETS = re.compile(
    r"""(?<![A-Za-z0-9]) (?:
        [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,}={0,2}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | (?:0x)? (?:[0-9a-fA-F]{8}){4,16}
    ) (?![A-Za-z0-9])""",
    re.VERBOSE,
)
# One segment of an identifier, path or date: a word or camel-case name with optional digits.
_NAME_PART = re.compile(
    r"\d*+(?:[A-Z]*+|[a-z]*+(?:[A-Z]{1,5}[a-z]{3,}+)*+|[A-Z][a-z]*+)\d*+"
)
# Same-case runs this long are rarely words, so they go through the token-efficiency test.
_LONG_RUN = re.compile(r"[a-z]{20}|[A-Z]{20}")
_SEPARATORS = re.compile(r"[+/_=-]+")
# The pre-tokenisation regex that the vocabulary expects before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE is slow on long unbroken strings, so they are tokenised in chunks of this length.
_CHUNK_CHARS = 2_048
_MIN_DISTINCT_CHARACTERS = 10

_SPANS_SCHEMA = "array<struct<kind:string, start:int, end:int, secret_start:int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "secret_start": pa.int32(),
    }
)


class Span(NamedTuple):
    """A match as code point offsets, end exclusive. ``secret_start`` skips an assignment's key."""

    kind: str
    start: int
    end: int
    secret_start: int


class SecretScanner:
    """Finds the spans of secrets, given the contents of a tiktoken rank file."""

    def __init__(
        self, rank_file: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
    ):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "secrets",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._max_chars_per_token = max_chars_per_token

    def scan(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return the spans for each text, sorted by start offset and then by ``KINDS`` order."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in _PATTERNS.items():
            # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    secret = match[match.lastindex]
                    if len(secret) >= min_length and (
                        kind != RANDOM or self.is_random(secret)
                    ):
                        spans_by_row[row].append(
                            Span(kind, *match.span(), match.start(match.lastindex))
                        )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def redact(self, texts: pa.StringArray) -> pa.StringArray:
        """Return each text with its secrets replaced by placeholders, or null if it has none."""
        pairs = zip(texts, self.scan(texts))
        return pa.array(
            [_redact_spans(t.as_py(), s) if s else None for t, s in pairs], pa.string()
        )

    def is_random(self, candidate: str) -> bool:
        """Check whether a candidate tokenises like noise, ignoring digests and identifiers."""
        remainder = _KNOWN_NON_SECRETS.sub("", candidate)
        if len(remainder) < _PATTERNS[RANDOM][1]:
            return False
        unmatched = "".join(
            part for part in _SEPARATORS.split(remainder) if not self._is_name(part)
        )
        return self._is_noise(unmatched)

    def _is_name(self, part: str) -> bool:
        """Check for an identifier. Long runs are tested alone so a long word cannot mask a key."""
        if not _NAME_PART.fullmatch(part):
            return False
        return not (_LONG_RUN.search(part) and self._is_noise(part))

    def _is_noise(self, text: str) -> bool:
        if len(set(text)) < _MIN_DISTINCT_CHARACTERS:
            return False
        chunks = (
            text[start : start + _CHUNK_CHARS]
            for start in range(0, len(text), _CHUNK_CHARS)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(text) <= self._max_chars_per_token * n_tokens


def find_secrets(
    documents: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add or overwrite a ``secrets`` column listing the spans found in each full text.

    The kinds ``assign``, ``access`` and ``hex`` are the leftmost non-overlapping matches of fixed
    patterns. The kind ``random`` marks key-like strings of 20 or more characters that have at most
    ``max_chars_per_token`` under the ``vocabulary``, excluding known digests and identifiers.
    Spans of different kinds may overlap. Null and empty texts have no spans. Rows are scanned
    independently, regardless of id.
    """

    def find_spans(scanner: SecretScanner, texts: pa.StringArray) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(_SPAN_ARROW_TYPE))

    spans = _build_scan_column(
        documents.sparkSession,
        vocabulary,
        max_chars_per_token,
        find_spans,
        _SPANS_SCHEMA,
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with a placeholder.

    Overlapping spans share one placeholder, and only the value of an assignment is redacted. All
    rows, null texts and other columns are preserved.
    """
    redacted = _build_scan_column(
        documents.sparkSession,
        vocabulary,
        max_chars_per_token,
        SecretScanner.redact,
        "string",
    )
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def _build_scan_column(
    spark: SparkSession,
    vocabulary: str,
    max_chars_per_token: float,
    process_batch: Callable[[SecretScanner, pa.StringArray], pa.Array],
    schema: str,
) -> Column:
    rank_file = spark.sparkContext.broadcast(read_tokenizer_file(vocabulary))

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rank_file.value, max_chars_per_token)
        for texts in batches:
            yield from (
                process_batch(scanner, texts[rows]) for rows in text_slices(texts)
            )

    return scan(clean_text())


def _redact_spans(text: str, spans: list[Span]) -> str:
    unredacted_parts, redacted_end = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= redacted_end:
            unredacted_parts.append(text[redacted_end:start])
        redacted_end = max(redacted_end, end)
    return PLACEHOLDER.join([*unredacted_parts, text[redacted_end:]])
