"""Main-text extraction from web pages, using a wrapper (page template) inferred for each host.

Each task aligns its own pages, and only the partial wrappers are shuffled and merged. This avoids
sending all of a host's pages to one task, however many there are.
"""

from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import Batches
from tastegrid.llm.html_tokens import parse_page
from tastegrid.llm.main_text import Slot, main_blocks
from tastegrid.llm.texts import clean_text, text_slices
from tastegrid.llm.wrappers import Term
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.scratch import materialize

# A wrapper that exceeds this many terms has its rarest names generalised.
MAX_TERMS = 5_000

_WRAPPER_SCHEMA = "host string, pages bigint, wrapper binary"
_WRAPPER_ARROW_SCHEMA = pa.schema(
    {"host": pa.string(), "pages": pa.int64(), "wrapper": pa.binary()}
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_TERMS_PER_TASK = 100_000
_HOSTS_PER_BATCH = 1_000
_NUM_SALTS = 64
_RARE_MATCHES = 3
_WRAPPER_CACHE_SIZE = 64


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Infer ``host, pages, wrapper`` from ``url, html``. Decode wrappers with ``Term.from_bytes``.

    Every page is aligned, and every host gets a wrapper. Above ``max_terms``, siblings that differ
    only in rare names are merged into one term; a wrapper still over the limit is not truncated.
    Pages whose URL has no host are skipped.
    """
    pages_with_host = pages.select(_extract_host(), clean_text("html")).where(
        "host IS NOT NULL"
    )
    wrappers = pages_with_host.mapInArrow(
        partial(_align_pages, max_terms=max_terms), _WRAPPER_SCHEMA
    )
    merge = partial(_align_wrappers, max_terms=max_terms)
    # Materialize before salting, because a retried task may produce different partial wrappers.
    wrappers = materialize(wrappers)
    for keys in (
        ["host", F.pmod(F.hash("pages", "wrapper"), F.lit(_NUM_SALTS))],
        ["host"],
    ):
        by_host = wrappers.repartition(*keys).sortWithinPartitions("host", "wrapper")
        wrappers = by_host.mapInArrow(merge, _WRAPPER_SCHEMA)
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for each input row, inferring ``wrappers`` if not provided.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined by a blank line. If a host has no wrapper, one is inferred from the page alone.
    Null or empty HTML yields empty text. Ids are passed through, duplicate rows all count as
    samples, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    cleaned = pages.select("page_id", "url", _extract_host(), clean_text("html"))
    joined = look_up(cleaned, wrappers.select("host", "wrapper"), "host", "left")
    schema = (
        f"{cleaned.select('page_id', 'url').schema.toNullable().toDDL()}, text string"
    )
    return joined.mapInArrow(_extract_text_batches, schema)


def _extract_host() -> Column:
    host = F.lower(F.regexp_extract(F.make_valid_utf8("url"), _HOST_PATTERN, 1))
    return F.nullif(host, F.lit("")).alias("host")


class _WrapperBuilder:
    """Incrementally builds the wrapper for one host."""

    def __init__(self, host: str, max_terms: int):
        self.host = host
        self.pages = 0
        self.wrapper = Term("body")
        self.size = 0
        self.max_terms = max_terms
        self.limit = max_terms

    def add_page(self, html: pa.StringScalar) -> int:
        """Align a page with the wrapper and return the net change in its term count."""
        return self._grown(1, self.wrapper.match(parse_page(html.as_py())))

    def add_wrapper(self, num_pages: int, serialized: bytes) -> None:
        self._grown(num_pages, self.wrapper.merge(Term.from_bytes(serialized)))

    def row(self) -> dict[str, object]:
        # Also generalise rare names that were added after their block was generalised.
        self.wrapper.generalise(_RARE_MATCHES, crowds=False)
        return {
            "host": self.host,
            "pages": self.pages,
            "wrapper": self.wrapper.to_bytes(),
        }

    def _grown(self, added_pages: int, added_terms: int) -> int:
        previous_size = self.size
        self.pages, self.size = self.pages + added_pages, self.size + added_terms
        if self.size > self.limit:
            self._shrink()
        return self.size - previous_size

    def _shrink(self) -> None:
        """Generalise names, rarest first. If the wrapper stays large, retry once it has doubled."""
        min_matches = _RARE_MATCHES
        max_matches = max(term.matches for term in self.wrapper.walk())
        while (
            2 * self.size > self.max_terms
            and min_matches <= _RARE_MATCHES * max_matches
        ):
            self.wrapper.generalise(min_matches)
            self.size, min_matches = len(self.wrapper.walk()), 2 * min_matches
        self.limit = max(self.max_terms, 2 * self.size)


def _align_pages(batches: Batches, max_terms: int) -> Batches:
    builders, buffered_terms = {}, 0
    for batch in batches:
        for host, page in zip(batch["host"].to_pylist(), batch["html"]):
            if host not in builders:
                builders[host], buffered_terms = (
                    _WrapperBuilder(host, max_terms),
                    buffered_terms + 1,
                )
            buffered_terms += builders[host].add_page(page)
            if buffered_terms > _TERMS_PER_TASK:
                yield pa.RecordBatch.from_pylist(
                    [b.row() for b in builders.values()], _WRAPPER_ARROW_SCHEMA
                )
                builders, buffered_terms = {}, 0
    yield pa.RecordBatch.from_pylist(
        [builder.row() for builder in builders.values()], _WRAPPER_ARROW_SCHEMA
    )


def _align_wrappers(batches: Batches, max_terms: int) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged_rows = []
    for host, host_rows in groupby(rows, itemgetter(0)):
        builder = _WrapperBuilder(host, max_terms)
        for _, num_pages, serialized in host_rows:
            builder.add_wrapper(num_pages, serialized)
        merged_rows.append(builder.row())
        if len(merged_rows) == _HOSTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(merged_rows, _WRAPPER_ARROW_SCHEMA)
            merged_rows = []
    yield pa.RecordBatch.from_pylist(merged_rows, _WRAPPER_ARROW_SCHEMA)


def _extract_text_batches(batches: Batches) -> Batches:
    load_slots = lru_cache(_WRAPPER_CACHE_SIZE)(
        lambda serialized: Slot(Term.from_bytes(serialized))
    )

    def extract_text(html: pa.StringScalar, wrapper: pa.BinaryScalar) -> str:
        page = parse_page(html.as_py())
        slots = load_slots(wrapper.as_py()) if wrapper.is_valid else Slot(Term.of(page))
        return "\n\n".join(main_blocks(page, slots))

    for batch in batches:
        for chunk in (batch[rows] for rows in text_slices(batch["html"])):
            texts = pa.array(
                map(extract_text, chunk["html"], chunk["wrapper"]), pa.string()
            )
            yield chunk.select(["page_id", "url"]).append_column("text", texts)
