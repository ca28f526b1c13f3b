"""Helpers for building small test corpora. All text is synthetic."""

import io
import random
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sort_rows

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "ǅ İ ß 😀 \u00a0 \u2028 日本語 e\u0301",
    "  two  spaces ",
    "z" * 50_000,
]
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "record",
    "row",
    "key",
    "n",
    "position",
    "slice",
    "words",
    "terms",
    "found",
    "parts",
    "address",
    "a.b`c",
)


def generate_words(seed, count):
    """Generate a deterministic list of random words. Lists from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def text(seed, count=60):
    return " ".join(generate_words(seed, count))


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def documents(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df, *extra_cols):
    return df.select(
        "*", *(F.lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df):
    """Collect a DataFrame's rows sorted by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(corpus_dir) / f"{name}.parquet",
        )
    return str(corpus_dir)


def stored(corpus_dir, name):
    return pq.read_table(Path(corpus_dir) / f"{name}.parquet").to_pylist()


def query_duckdb(corpus_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(corpus_dir) / name}.parquet'"
            )
        return sort_rows(conn.sql(query).fetchall())


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_shuffled_columns(df):
    """Return the input columns of each shuffle in the query plan, asserting that it has at least one shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\s+Input \[\d+\]: (.*)", plan.getvalue())
    assert shuffle_inputs
    return shuffle_inputs
