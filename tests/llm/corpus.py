"""Small test corpora. All words, pages and keys are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.tables import SCHEMAS
from tastegrid.runtime.frames import create_small_dataframe

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
MULTI_TASK_CONF = SMALL_BATCH_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_salt bytes component count digest document draw group hash host id ids kept label length"
    " n_words offset order original payload piece position rank rare removed row runs score secrets"
    " sequence_id shard start width word wrapper"
).split() + ["a.b c"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n",
    "one",
    "Two words",
    "TWO\x0bWORDS\r\n",
    "É é İ ß K ſ no break wide\u0085next\x1cunit \x00nul",
    "  led and trailed by spaces   ",
    "emoji 🙂🙂 漢字かな 𝔘 it's we'll 12,345.67",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ing tion er an the".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(rng: random.Random, n_words: int, per_line: int = 25) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, two very long texts, null and duplicate ids, and duplicate rows."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 80)
    long_text = prose(rng, 60_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 100_000], 9_000),
        (-7, prose(rng, 70)),
    ]
    rows += [
        (9_500, duplicate_text),
        (9_500, duplicate_text),
        (9_501, prose(rng, 60)),
        (9_501, prose(rng, 90)),
    ]
    return [
        *rows,
        (None, prose(rng, 75)),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, prose(rng, 55)),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with ``CONFLICTING_COLUMN_NAMES`` appended."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def write_corpus_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables. Rows may omit trailing columns."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{folder}/{name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))
