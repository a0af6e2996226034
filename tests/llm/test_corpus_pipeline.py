import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tastegrid.llm.packing import TOKENIZER
from tastegrid.llm.tables import SCHEMAS, read_tokenizer_file
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_documents,
    prose,
    table,
    write_corpus_tables,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.crashes import losing_executors


def test_pipeline_applies_all_stages_despite_executor_loss(spark, tmp_path):
    rng = random.Random(17)
    clean_docs = {i: prose(rng, rng.randint(60, 900), per_line=900) for i in range(30)}
    low_quality_docs = {
        i: prose(rng, 80, per_line=900).replace(" ", "$$$ ") for i in range(30, 50)
    }
    shared_line, unique_line, text_before_secret = (
        prose(rng, 70, per_line=70) for _ in range(3)
    )
    clean_docs[50] = f"{prose(rng, 200, per_line=200)}\n{shared_line}"
    # The token is not a real credential.
    dirty_docs = {
        51: f"{shared_line}\n{unique_line}",
        52: clean_docs[50],
        53: apply_random_edits(rng, max(clean_docs.values(), key=len), 2),
        54: f"{text_before_secret} token=q7Zk2VxN9bWp4LtR",
        55: "too short",
    }
    folder = write_corpus_tables(
        tmp_path,
        documents=list((clean_docs | low_quality_docs | dirty_docs).items()),
        labels=[(i, int(i in clean_docs)) for i in range(10, 45)],
    )
    with losing_executors(spark):
        pieces = sorted(
            collect_rows(run(spark, folder).select("doc_id", "piece", "ids"))
        )

    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER))
    tokens_by_doc = {}
    for doc_id, _, ids in pieces:
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert texts == clean_docs | {
        51: unique_line,
        54: f"{text_before_secret} token=[SECRET]",
    }


def test_each_stage_handles_edge_case_documents(spark, no_rows):
    rows = [
        (i, text, None, None, len(text or "")) for i, text in make_edge_case_documents()
    ]
    docs = table(spark, rows, SCHEMAS["documents"])
    id_counts = Counter(row[0] for row in rows)
    dropped_ids = {
        "quality_rules": [*range(9_000, 9_010), 9_011, None],
        "line_dedup": [None],
        "near_dedup": [9_006, 9_500, None],
    }
    for name, stage in STAGES:
        result = stage(spark, docs, no_rows)
        if name == "packing":
            result = result.where("piece = 0")
        else:
            assert result.dtypes == docs.dtypes
            result = result.where(
                "n_chars = coalesce(length(text), 0) AND `a.b c` = 'extra'"
            )
        assert_rows(
            result.select("doc_id"),
            zip((id_counts - Counter(dropped_ids.get(name))).elements()),
        )


def test_empty_input_returns_no_rows(spark, no_rows):
    assert_rows(run(spark, no_rows), [])
