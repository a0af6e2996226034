import random
from collections import Counter, defaultdict
from itertools import takewhile
from os.path import commonprefix

import pytest

from tastegrid.llm.lcp_intervals import longest_earlier_repeats
from tastegrid.llm.line_dedup import COMMON_DOCUMENTS, MIN_CHARS, remove_repeated_runs
from tastegrid.llm.queries import deduplicated_lines
from tastegrid.llm.suffix_array import suffix_array
from tastegrid.runtime.frames import create_small_dataframe
from tests.llm.corpus import (
    MULTI_TASK_CONF,
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF


def reference_line_dedup(rows, min_chars=MIN_CHARS, min_lines=1):
    """Return ``(doc_id, text, removed)`` by comparing each suffix of lines to all earlier ones."""
    suffixes, results = defaultdict(list), {}
    doc_freq = Counter(
        line for _, text in set(rows) for line in set((text or "").split("\n"))
    )
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        nonblank_idx, duplicates = [
            n for n, line in enumerate(lines) if split_words(line)
        ], set()
        nonblank_lines = [lines[n] for n in nonblank_idx]
        for start, line in enumerate(nonblank_lines):
            matches = (
                commonprefix([nonblank_lines[start:], suffix])
                for suffix in suffixes[line]
            )
            run = max(matches, key=len, default=[])
            if sum(map(len, run)) < min_chars:
                run = list(
                    takewhile(
                        lambda run_line: doc_freq[run_line] >= COMMON_DOCUMENTS, run
                    )
                )
            if len(run) >= min_lines:
                duplicates.update(range(start, start + len(run)))
            suffixes[line].append(nonblank_lines[start:])
        drop_idx = {
            n
            for i in duplicates
            for n in range(nonblank_idx[i], nonblank_idx[i + (i + 1 in duplicates)] + 1)
        }
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in drop_idx
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(duplicates))
    return [results[row] for row in rows]


def test_job_matches_sequential_reference(spark, sample):
    expected = reference_line_dedup(read_rows(sample, "documents", "doc_id", "text"))
    assert_rows(deduplicated_lines(spark, sample), expected)


@pytest.mark.parametrize("doublings", [1, 3])
def test_suffix_array_lcps_and_repeats_match_brute_force(spark, configured, doublings):
    rng = random.Random(8)
    sequences = [
        [rng.choice([0, 0, 5, 9]) for _ in range(rng.randint(1, 12))] for _ in range(30)
    ]
    sequences += [[0] * 21, [0] * 20 + [5], sequences[0], sequences[0]]
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(sequences) for pos in range(len(s))
    )
    rows = [(n, pos, suffix[0], len(suffix)) for suffix, n, pos in suffixes]
    lcps = [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
    ]
    schema = "sequence bigint, position int, symbol bigint, length int"
    with configured(MULTI_TASK_CONF):
        result_df = suffix_array(
            create_small_dataframe(spark, sorted(rows), schema), doublings
        )
    assert_rows(
        result_df,
        [(*row, rank, lcp) for rank, (row, lcp) in enumerate(zip(rows, lcps))],
    )

    def find_longest_repeat(suffix, *location):
        earlier = (
            other
            for other, *other_location in suffixes
            if tuple(other_location) < location
        )
        return *location, max(
            (len(commonprefix([suffix, other])) for other in earlier), default=0
        )

    repeats_df = longest_earlier_repeats(result_df, blocks_per_merge=5)
    assert_rows(
        repeats_df.select("sequence", "position", "repeat"),
        [find_longest_repeat(*s) for s in suffixes],
    )


def test_deduplicates_worked_example_and_edge_cases(spark, configured):
    passage = prose(random.Random(9), 60, per_line=60)
    original = f"{passage}\nYours,\nAda"
    rows = [
        (2, f"Hello\n{passage}\n \nYours,\n\nBob\nAda"),
        (1, original),
        (3, original),
    ]
    docs_df = documents(spark, [*rows, *make_edge_case_documents()])
    result_df = remove_repeated_runs(docs_df, count_column="n")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in str(
            result_df._jdf.queryExecution().executedPlan()
        )
    expected = [(1, original, 0), (2, "Hello\n\nBob\nAda", 2), (3, "", 3)]
    assert result_df.columns == [*docs_df.columns, "n"]
    assert_rows(
        result_df.select("doc_id", "text", "n"),
        expected + reference_line_dedup(make_edge_case_documents()),
    )
    assert_rows(result_df.select("runs", "row", "removed").distinct(), [("extra",) * 3])


def test_deduplicates_short_line_runs_without_broadcast(spark, configured):
    rng = random.Random(10)
    lines = ["a", "a", "bb", "ccc", "", " ", "dddddddd", "é\r"]
    rows = [(i, "\n".join(rng.choices([*lines, f"own {i}"], k=14))) for i in range(60)]
    with configured(NO_BROADCAST_CONF | MULTI_TASK_CONF):
        result_df = remove_repeated_runs(documents(spark, rows), 7, 2, count_column="n")
        assert_rows(
            result_df.select("doc_id", "text", "n"), reference_line_dedup(rows, 7, 2)
        )


def test_removes_short_line_with_high_document_frequency(spark):
    notice = "All rights reserved."
    unique_lines = [f"own {i}" for i in range(COMMON_DOCUMENTS)]
    endings = ["\nYes." * COMMON_DOCUMENTS, *["\nYes."] * (COMMON_DOCUMENTS - 2), ""]
    rows = [
        (i, f"{unique_lines[i]}\n{notice}{ending}") for i, ending in enumerate(endings)
    ]
    result_df = remove_repeated_runs(
        documents(spark, [*rows, rows[0]]), count_column="n"
    )
    deduped_rows = [
        (i, unique_lines[i] + ending, 1) for i, ending in enumerate(endings) if i
    ]
    assert_rows(
        result_df.select("doc_id", "text", "n"), [(*rows[0], 0)] * 2 + deduped_rows
    )


def test_rejects_zero_min_chars(spark):
    with pytest.raises(ValueError, match="at least one line"):
        remove_repeated_runs(documents(spark, []), min_chars=0)


def test_empty_input(spark, no_rows):
    assert_rows(deduplicated_lines(spark, no_rows), [])
