"""Helpers for building small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_FIELDS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id node root size rate seed copies count score weight target digest signature component_id kept document "
    "verdict draw chunk words marks spans quality source_key place start ids item_id"
).split()
SYLLABLES = {
    "aa": "ka ri to mu sen ya ko shi na mi".split(),
    "bb": "sch ung ver ein ach keit ber tz pf ge".split(),
    "cc": "ção lhe nho que ão des vi bra os um".split(),
}


def make_df(spark, fields, rows, extra_columns=CONFLICTING_COLUMNS):
    """Build a DataFrame from tuples or dicts. Missing fields are null; extra columns expose name collisions."""
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(fields))
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_columns)
    )


def documents(spark, rows):
    return make_df(spark, DOCUMENT_FIELDS, rows)


def write_table(data_dir, name, df) -> str:
    pq.write_table(df.toArrow(), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def numbered(prefix, count, start=0) -> list[str]:
    """Return `count` distinct words, each made of `prefix` and a sequential number."""
    return [f"{prefix}{number}" for number in range(start, start + count)]


def generate_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
